-- Each export's clusters with their missing values and their length.
WITH clean AS (
    SELECT * REPLACE (
        if(isfinite(pipelines_status_realtime_pipeline_latency), pipelines_status_realtime_pipeline_latency, NULL)
            AS pipelines_status_realtime_pipeline_latency,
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
    WHERE cluster_id IS NOT NULL
),
active AS (
    SELECT app, run_at, cluster_id, ts,
        count(pipelines_status_realtime_pipeline_latency) FILTER (pipeline_id IS NOT NULL) AS latency,
        count(node_cpu_usage) AS node_cpu,
        count(node_mem_usage) AS node_mem,
        count(pipelines_server_cpu_usage) AS server_cpu,
        count(pipelines_server_mem_usage) AS server_mem
    FROM clean
    GROUP BY app, run_at, cluster_id, ts
    HAVING count(pipeline_id) > 0
)
SELECT app, run_at, cluster_id, count(*) AS times, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS span_seconds,
    count(*) FILTER (latency = 0) AS missing_latency,
    count(*) FILTER (node_cpu = 0) AS missing_node_cpu,
    count(*) FILTER (node_mem = 0) AS missing_node_mem,
    count(*) FILTER (server_cpu = 0) AS missing_server_cpu,
    count(*) FILTER (server_mem = 0) AS missing_server_mem,
    min(least(latency, node_cpu, node_mem, server_cpu, server_mem)) > 0 AS null_free,
    times >= 10 AND span_seconds >= 270 AS long_enough
FROM active
GROUP BY app, run_at, cluster_id
