-- Each application's stays on one cluster.
WITH means AS (
    SELECT app, cluster_id, ts, avg(pipelines_status_realtime_pipeline_latency) AS latency
    FROM telemetry
    WHERE pipeline_id IS NOT NULL AND cluster_id IS NOT NULL AND isfinite(pipelines_status_realtime_pipeline_latency)
    GROUP BY app, cluster_id, ts
),
timeline AS (
    SELECT * FROM means QUALIFY row_number() OVER (PARTITION BY app, ts ORDER BY cluster_id DESC) = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY app ORDER BY ts)
        - row_number() OVER (PARTITION BY app, cluster_id ORDER BY ts) AS island
    FROM timeline
),
stays AS (
    SELECT app, cluster_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS times, avg(latency) AS latency
    FROM islands
    GROUP BY app, cluster_id, island
)
SELECT app, row_number() OVER in_order AS stay_no, cluster_id, first_ts, last_ts, times, latency,
    lag(cluster_id) OVER in_order AS previous_cluster, lag(latency) OVER in_order AS previous_latency
FROM stays
WINDOW in_order AS (PARTITION BY app ORDER BY first_ts)
