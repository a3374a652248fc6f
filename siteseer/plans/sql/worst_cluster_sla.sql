-- Each export's worst cluster against one latency limit.
WITH latencies AS (
    SELECT app, run_at, coalesce(cluster_id, 'no_cluster') AS cluster_id,
        avg(pipelines_status_realtime_pipeline_latency) AS latency
    FROM telemetry
    WHERE isfinite(pipelines_status_realtime_pipeline_latency)
    GROUP BY 1, 2, 3
),
worst AS (
    SELECT *, row_number() OVER (PARTITION BY app, run_at ORDER BY cluster_id) - 1 AS cluster_no
    FROM latencies
    QUALIFY row_number() OVER (PARTITION BY app, run_at ORDER BY latency DESC, cluster_id) = 1 AND latency > 0
)
SELECT app, run_at, coalesce(latency, 0) AS max_latency, coalesce(cluster_id, 'None') AS max_cluster,
    coalesce(cluster_no, -1)::INTEGER AS max_index,
    CASE WHEN latency IS NULL THEN 'no values' WHEN latency > 0.1 THEN 'migrate' ELSE 'below SLA' END AS outcome
FROM (SELECT DISTINCT app, run_at FROM telemetry) LEFT JOIN worst USING (app, run_at)
