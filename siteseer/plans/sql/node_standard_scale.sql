-- Every reading standardised by the training rows of its own node.
WITH series AS (
    SELECT *,
        row_number() OVER (PARTITION BY node ORDER BY ts, reading_id)
            <= floor(0.7::DOUBLE * count(*) OVER (PARTITION BY node)) AS is_training
    FROM node_series
    WHERE node IS NOT NULL
        AND isfinite(cpu_usage)
        AND isfinite(mem_usage)
        AND isfinite(net_rate)
        AND isfinite(request_rate)
        AND isfinite(prediction_time)
),
channels AS (
    SELECT * FROM series UNPIVOT (val FOR channel IN (cpu_usage, mem_usage, net_rate, request_rate, prediction_time))
),
fitted AS (
    SELECT node, channel, avg(val) AS centre, if(min(val) = max(val), 1, stddev_pop(val)) AS spread
    FROM channels
    WHERE is_training
    GROUP BY node, channel
),
scaled AS (
    SELECT *, (val - centre) / spread AS z FROM channels JOIN fitted USING (node, channel)
)
SELECT reading_id, node, is_training,
    max(z) FILTER (channel = 'cpu_usage') AS cpu_usage,
    max(z) FILTER (channel = 'mem_usage') AS mem_usage,
    max(z) FILTER (channel = 'net_rate') AS net_rate,
    max(z) FILTER (channel = 'request_rate') AS request_rate,
    max(z) FILTER (channel = 'prediction_time') AS prediction_time,
    max(centre) FILTER (channel = 'prediction_time') AS target_centre,
    max(spread) FILTER (channel = 'prediction_time') AS target_spread,
    max(val) FILTER (channel = 'prediction_time') AS restored_target
FROM scaled
GROUP BY reading_id, node, is_training
