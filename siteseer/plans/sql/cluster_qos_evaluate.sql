-- The errors of every usable model on its cluster's held-out samples.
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
samples AS (
    SELECT cluster_id, ts, qos, row_number() OVER in_order - 11 AS sample_no,
        floor(0.8::DOUBLE * (count(*) OVER (PARTITION BY cluster_id) - 10)) AS train_samples,
        list([
            node_cpu_usage, node_mem_usage, pipelines_server_cpu_usage, pipelines_server_mem_usage,
            pipelines_status_realtime_pipeline_latency, pipelines_status_idelta_fps
        ]) OVER (in_order ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS x
    FROM buckets
    WINDOW in_order AS (PARTITION BY cluster_id ORDER BY ts)
    QUALIFY sample_no >= 0
),
usable AS (
    SELECT *, list_transform(range(1, 8), lambda i: coalesce(nullif(scale_max[i] - scale_min[i], 0), 1)) AS widths
    FROM cluster_models
    WHERE len(weights) = 61 AND len(list_filter(weights, lambda v: isfinite(v))) = 61
        AND len(scale_min) = 7 AND len(list_filter(scale_min, lambda v: isfinite(v))) = 7
        AND len(scale_max) = 7 AND len(list_filter(scale_max, lambda v: isfinite(v))) = 7
),
scored AS (
    SELECT *, (qos - scale_min[7]) / widths[7] AS truth, weights[61] + list_dot_product(
        flatten(list_transform(x, lambda r: list_transform(r, lambda v, i: (v - scale_min[i]) / widths[i]))),
        weights[1:60]
    ) AS estimate
    FROM samples JOIN usable USING (cluster_id)
)
SELECT cluster_id, version_no, count(*) AS samples, avg(abs(estimate - truth)) AS mae,
    avg((estimate - truth) ^ 2) AS mse, if(var_pop(truth) < 1e-12, NULL, 1 - mse / var_pop(truth)) AS r2
FROM scored
WHERE sample_no >= train_samples
GROUP BY model_id, cluster_id, version_no
