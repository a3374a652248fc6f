-- The four training losses of each logged model per step.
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
scaled AS (
    SELECT model_name, step, e / if(stddev_pop(actual) OVER () < 1e-9, 1, stddev_pop(actual) OVER ()) AS z FROM errors
)
SELECT model_name, step, count(*) AS pairs, avg(z * z) AS mse, avg(abs(z)) AS mae, (mse + mae) / 2 AS blended,
    avg(if(abs(z) < 1, z * z / 2, abs(z) - 0.5)) AS smooth_l1
FROM scaled
GROUP BY model_name, step
