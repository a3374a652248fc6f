-- The usage rows, with the video server's usage zeroed where no stream ran.
WITH clean AS (
    SELECT * REPLACE (
        if(isfinite(node_cpu_usage), node_cpu_usage, NULL)
            AS node_cpu_usage,
        if(isfinite(node_mem_usage), node_mem_usage, NULL)
            AS node_mem_usage,
        if(isfinite(pipelines_server_cpu_usage), pipelines_server_cpu_usage, NULL)
            AS pipelines_server_cpu_usage,
        if(isfinite(pipelines_server_mem_usage), pipelines_server_mem_usage, NULL)
            AS pipelines_server_mem_usage
    )
    FROM telemetry
),
flagged AS (
    SELECT *, count(pipeline_id) OVER (PARTITION BY app, run_at, ts, cluster_id) = 0 AS idle FROM clean
)
SELECT row_id, ts, cluster_id, idle, node_cpu_usage, node_mem_usage,
    if(idle, 0, pipelines_server_cpu_usage) AS pipelines_server_cpu_usage,
    if(idle, 0, pipelines_server_mem_usage) AS pipelines_server_mem_usage
FROM flagged
WHERE coalesce(node_cpu_usage, node_mem_usage, pipelines_server_cpu_usage, pipelines_server_mem_usage) IS NOT NULL
