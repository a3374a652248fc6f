-- How often the rule decides alike on forecasts and on observations.
WITH forecasts AS (
    SELECT DISTINCT * FROM forecast_log WHERE isfinite(predicted_latency)
),
lined_up AS (
    SELECT *, (
        SELECT avg(pipelines_status_realtime_pipeline_latency) FROM telemetry t
        WHERE t.app = f.app AND t.cluster_id = f.cluster_id AND epoch_us(t.ts) = f.target_epoch * 1000000
            AND isfinite(pipelines_status_realtime_pipeline_latency)
    ) AS actual
    FROM forecasts f
),
errors AS (
    SELECT *, predicted_latency - actual AS e FROM lined_up WHERE actual IS NOT NULL
),
cases AS (
    SELECT model_name, cluster_type,
        if(cluster_type = 'edge', avg(predicted_latency) > 0.2, avg(predicted_latency) < 0.045) AS foreseen,
        if(cluster_type = 'edge', avg(actual) > 0.2, avg(actual) < 0.045) AS happened
    FROM errors JOIN sites ON site_id = cluster_id
    WHERE cluster_type IN ('edge', 'cloud')
    GROUP BY run_id, model_name, cluster_id, cluster_type
)
SELECT model_name, cluster_type, count(*) FILTER (foreseen AND happened) AS hits,
    count(*) FILTER (foreseen AND NOT happened) AS false_alarms, count(*) FILTER (happened AND NOT foreseen) AS misses,
    count(*) FILTER (NOT foreseen AND NOT happened) AS quiet
FROM cases
GROUP BY model_name, cluster_type
