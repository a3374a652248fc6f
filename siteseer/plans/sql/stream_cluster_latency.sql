-- Latency per application, cluster and five-minute window.
SELECT to_timestamp(epoch_us(ts) // 300000000 * 300) AS window_start, app,
    coalesce(cluster_id, 'no_cluster') AS cluster_id, count(*) AS readings,
    avg(pipelines_status_realtime_pipeline_latency) AS avg_latency,
    max(pipelines_status_realtime_pipeline_latency) AS max_latency
FROM telemetry
WHERE isfinite(pipelines_status_realtime_pipeline_latency)
GROUP BY 1, 2, 3
