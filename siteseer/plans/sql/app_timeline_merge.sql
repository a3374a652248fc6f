-- One latency timeline per application, in which newer exports revise older ones.
WITH means AS (
    SELECT app, cluster_id, ts, run_at, avg(pipelines_status_realtime_pipeline_latency) AS latency
    FROM telemetry
    WHERE pipeline_id IS NOT NULL AND cluster_id IS NOT NULL AND isfinite(pipelines_status_realtime_pipeline_latency)
    GROUP BY app, cluster_id, ts, run_at
),
timeline AS (
    SELECT * FROM means QUALIFY row_number() OVER (PARTITION BY app, ts ORDER BY cluster_id DESC, run_at DESC) = 1
)
SELECT app, ts, row_number() OVER (PARTITION BY app ORDER BY ts) - 1 AS row_no, cluster_id, run_at, latency,
    first_value(cluster_id) OVER (PARTITION BY app ORDER BY ts DESC) AS current_cluster
FROM timeline
