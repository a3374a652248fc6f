-- Numbered 15-second means per cluster.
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
)
SELECT cluster_id, ts, row_number() OVER (PARTITION BY cluster_id ORDER BY ts) - 1 AS row_no, source_rows,
    node_cpu_usage, node_mem_usage, pipelines_server_cpu_usage, pipelines_server_mem_usage,
    pipelines_status_realtime_pipeline_latency, pipelines_status_idelta_fps, qos
FROM buckets
