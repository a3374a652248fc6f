-- Each application's smoothed latency every five minutes.
WITH means AS (
    SELECT app, cluster_id, ts, avg(pipelines_status_realtime_pipeline_latency) AS latency
    FROM telemetry
    WHERE pipeline_id IS NOT NULL AND cluster_id IS NOT NULL AND isfinite(pipelines_status_realtime_pipeline_latency)
    GROUP BY app, cluster_id, ts
),
timeline AS (
    SELECT * FROM means QUALIFY row_number() OVER (PARTITION BY app, ts ORDER BY cluster_id DESC) = 1
),
newest AS (
    SELECT *, to_timestamp((epoch_us(ts) // 300000000 + ahead) * 300) AS cycle_at
    FROM (SELECT *, unnest([1, 2]) AS ahead FROM timeline)
    QUALIFY row_number() OVER (PARTITION BY app, cycle_at ORDER BY ts DESC) <= 10
)
SELECT app, cycle_at, max(ts) AS origin_ts, arg_max(cluster_id, ts) AS cluster_id,
    list_reduce(list(latency ORDER BY ts), lambda smoothed, x: (smoothed + x) / 2) AS predicted_latency
FROM newest
GROUP BY app, cycle_at
HAVING count(*) = 10
