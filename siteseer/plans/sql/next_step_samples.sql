-- Each cluster's scaled samples of ten rows and the next score.
WITH archived AS (
    SELECT * FROM qos_history QUALIFY row_number() OVER (PARTITION BY ts, cluster_id ORDER BY batch_no) = 1
),
buckets AS (
    SELECT cluster_id, to_timestamp(epoch_us(archived.ts) // 15000000 * 15) AS ts, count(*) AS source_rows,
        avg(node_cpu_usage) AS node_cpu_usage,
        avg(node_mem_usage) AS node_mem_usage,
        avg(pipelines_server_cpu_usage) AS pipelines_server_cpu_usage,
        avg(pipelines_server_mem_usage) AS pipelines_server_mem_usage,
        avg(pipelines_status_realtime_pipeline_latency) AS pipelines_status_realtime_pipeline_latency,
        avg(pipelines_status_idelta_fps) AS pipelines_status_idelta_fps,
        avg(qos) AS qos
    FROM archived
    WHERE isfinite(node_cpu_usage)
        AND isfinite(node_mem_usage)
        AND isfinite(pipelines_server_cpu_usage)
        AND isfinite(pipelines_server_mem_usage)
        AND isfinite(pipelines_status_realtime_pipeline_latency)
        AND isfinite(pipelines_status_idelta_fps)
        AND isfinite(qos)
    GROUP BY 1, 2
),
scaled AS (
    SELECT cluster_id, ts,
        (COLUMNS(* EXCLUDE (cluster_id, ts)) - min(COLUMNS(* EXCLUDE (cluster_id, ts))) OVER c) / if(
            max(COLUMNS(* EXCLUDE (cluster_id, ts))) OVER c - min(COLUMNS(* EXCLUDE (cluster_id, ts))) OVER c < 1e-12,
            1,
            max(COLUMNS(* EXCLUDE (cluster_id, ts))) OVER c - min(COLUMNS(* EXCLUDE (cluster_id, ts))) OVER c
        ) AS "\0"
    FROM buckets
    WINDOW c AS (PARTITION BY cluster_id)
),
samples AS (
    SELECT cluster_id, ts, qos, row_number() OVER in_order - 11 AS sample_no,
        floor(0.8::DOUBLE * (count(*) OVER (PARTITION BY cluster_id) - 10)) AS train_samples,
        list([
            node_cpu_usage, node_mem_usage, pipelines_server_cpu_usage, pipelines_server_mem_usage,
            pipelines_status_realtime_pipeline_latency, pipelines_status_idelta_fps
        ]) OVER (in_order ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS x
    FROM scaled
    WINDOW in_order AS (PARTITION BY cluster_id ORDER BY ts)
    QUALIFY sample_no >= 0
)
SELECT cluster_id, sample_no, ts, if(sample_no < train_samples, 'train', 'val') AS split_name, x, qos AS y FROM samples
