-- Every twenty consecutive rows of each application's stepped latency that lie within a day of their cycle.
WITH points AS (
    SELECT cluster_id, list_sort(map_entries(label_set)) AS labels, label_set['app'] AS app,
        label_set['pipeline_id'] AS pipeline_id, ts, max(sample_value) AS sample_value
    FROM metric_samples
    WHERE isfinite(sample_value) AND metric = 'pipelines_status_realtime_pipeline_latency' AND cluster_id IS NOT NULL
        AND label_set['pipeline_state'] = 'RUNNING' AND app IS NOT NULL AND pipeline_id IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
),
reach AS (
    SELECT *, to_timestamp(((epoch_us(ts) + 29999999) // 30000000 + ahead) * 30) AS grid_ts
    FROM (SELECT *, unnest(range(10)) AS ahead FROM points)
),
levels AS (
    SELECT * FROM reach
    QUALIFY row_number() OVER (PARTITION BY cluster_id, labels, grid_ts ORDER BY ts DESC) = 1
),
timeline AS (
    SELECT app, grid_ts, cluster_id, avg(level) AS latency
    FROM (SELECT app, grid_ts, cluster_id, pipeline_id, max(sample_value) AS level FROM levels GROUP BY 1, 2, 3, 4)
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY app, grid_ts ORDER BY cluster_id DESC) = 1
),
windows AS (
    SELECT app, grid_ts AS origin_ts, cluster_id, list(latency) OVER span AS latencies,
        epoch_us(min(grid_ts) OVER span) AS start_micros,
        to_timestamp((epoch_us(max(grid_ts) OVER span) + 299999999) // 300000000 * 300) AS cycle_at
    FROM timeline
    WINDOW span AS (PARTITION BY app ORDER BY grid_ts ROWS BETWEEN 9 PRECEDING AND 10 FOLLOWING)
)
SELECT app, origin_ts, cycle_at, cluster_id, latencies[1:10] AS x, latencies[11:20] AS y
FROM windows
WHERE len(latencies) = 20 AND epoch_us(cycle_at) - start_micros <= 86400000000
