-- Every node's newest value of each channel, repeated over ten steps.
WITH newest AS (
    SELECT *
    FROM node_series UNPIVOT (val FOR channel IN (cpu_usage, mem_usage, net_rate, request_rate, prediction_time))
    WHERE node IS NOT NULL AND isfinite(val)
    QUALIFY row_number() OVER (PARTITION BY node, channel ORDER BY ts DESC, reading_id DESC) = 1
)
SELECT node, channel, step::INTEGER AS step, ts + to_seconds(30 * step) AS forecast_ts,
    floor(epoch(forecast_ts))::BIGINT AS target_epoch, val AS prediction
FROM (SELECT *, unnest(range(1, 11)) AS step FROM newest)
