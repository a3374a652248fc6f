-- Every logged forecast beside the latency later observed.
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
)
SELECT run_id, step, app, cluster_id, target_epoch, predicted_latency, actual, actual - predicted_latency AS residual
FROM lined_up
