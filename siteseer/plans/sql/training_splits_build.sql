-- Each application's clusters chained on one time axis and split chronologically.
WITH RECURSIVE means AS (
    SELECT app, cluster_id, ts, avg(pipelines_status_realtime_pipeline_latency) AS latency
    FROM telemetry
    WHERE pipeline_id IS NOT NULL AND cluster_id IS NOT NULL AND isfinite(pipelines_status_realtime_pipeline_latency)
    GROUP BY app, cluster_id, ts
),
spans AS (
    SELECT app, cluster_id, epoch_us(min(ts)) AS first_us, epoch_us(max(ts)) AS last_us,
        row_number() OVER (PARTITION BY app ORDER BY cluster_id) AS place
    FROM means
    GROUP BY app, cluster_id
),
chained AS (
    SELECT app, cluster_id, place, last_us, 0::BIGINT AS shift FROM spans WHERE place = 1
    UNION ALL
    SELECT s.app, s.cluster_id, s.place, s.last_us,
        ((c.last_us + c.shift) // 86400000000 * 24 + 33) * 3600000000 - s.first_us
    FROM chained c JOIN spans s ON s.app = c.app AND s.place = c.place + 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY app, cluster_id ORDER BY ts) - 1 AS row_no,
        floor(0.8::DOUBLE * count(*) OVER (PARTITION BY app, cluster_id)) AS test_start
    FROM means
)
SELECT app, cluster_id, ts, ts + to_microseconds(shift) AS shifted_ts, latency,
    CASE WHEN row_no < floor(0.9::DOUBLE * test_start) THEN 'train' WHEN row_no < test_start THEN 'val' ELSE 'test' END
        AS split_name
FROM numbered JOIN chained USING (app, cluster_id)
