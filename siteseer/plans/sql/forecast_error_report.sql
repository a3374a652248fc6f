-- The errors of the logged forecasts per model and application.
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
)
SELECT model_name, app, count(*) AS pairs, count(*) FILTER (actual = 0) AS zero_actuals,
    avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(mse) AS rmse,
    if(zero_actuals > 0, NULL, avg(abs(e / actual))) AS mape,
    if(zero_actuals > 0, NULL, avg((e / actual) ^ 2)) AS mspe,
    if(var_pop(actual) < 1e-18, NULL, sqrt(mse / var_pop(actual))) AS rse,
    if(var_pop(actual) < 1e-18, NULL, 1 - mse / var_pop(actual)) AS r2
FROM errors
GROUP BY model_name, app
