-- Frame rate and quality score of every video stream.
WITH readings AS (
    SELECT app, cluster_id, pipeline_id, ts, pipelines_status_frame_count AS frames,
        pipelines_status_elapsed_time AS elapsed, pipelines_status_realtime_pipeline_latency AS latency
    FROM telemetry
    WHERE pipeline_id IS NOT NULL AND cluster_id IS NOT NULL
        AND isfinite(frames) AND isfinite(elapsed) AND isfinite(latency)
    QUALIFY row_number() OVER (PARTITION BY app, cluster_id, pipeline_id, ts ORDER BY row_id) = 1
),
steps AS (
    SELECT *, frames - lag(frames) OVER in_order AS gained, elapsed - lag(elapsed) OVER in_order AS passed
    FROM readings
    WINDOW in_order AS (PARTITION BY app, cluster_id, pipeline_id ORDER BY ts)
),
scored AS (
    SELECT *, CASE WHEN passed > 0 THEN gained / passed WHEN passed <= 0 THEN 0 END AS fps,
        if(fps BETWEEN 20 AND 30 AND latency BETWEEN 0.001 AND 0.2, (fps - 20) / 20 + (0.2 - latency) / 0.398, 0) AS qos
    FROM steps
)
SELECT app, cluster_id, pipeline_id, min(ts) AS first_ts, max(ts) AS last_ts, count(passed) AS intervals,
    count(*) FILTER (passed <= 0) AS stalled, avg(fps) AS mean_fps, avg(qos) FILTER (passed IS NOT NULL) AS mean_qos
FROM scored
GROUP BY app, cluster_id, pipeline_id
