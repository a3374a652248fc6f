-- The production linear forecast of every window and channel.
WITH series AS (
    SELECT *, row_number() OVER (PARTITION BY node ORDER BY ts, reading_id) - 1 AS row_no,
        count(*) OVER (PARTITION BY node) AS n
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
windows AS (
    SELECT *, reading_id AS origin_id,
        list(val)
            OVER (in_order ROWS BETWEEN 9 PRECEDING AND 0 FOLLOWING) AS w
    FROM channels
    WINDOW in_order AS (PARTITION BY node, channel ORDER BY row_no)
    QUALIFY len(w) = 10
),
model AS (
    SELECT weights, unnest([1, 2, 3]) AS step
    FROM (
        SELECT weights FROM shared_models
        WHERE model_name = 'linear' AND stage = 'Production'
        ORDER BY version_no DESC, model_id DESC
        LIMIT 1
    )
    WHERE len(weights) = 33 AND len(list_filter(weights, lambda v: isfinite(v))) = 33
),
forecasts AS (
    SELECT origin_id, step, node, channel,
        list_dot_product(w, weights[11 * step - 10:11 * step - 1]) + weights[11 * step] AS prediction
    FROM windows, model
)
SELECT origin_id, step, node,
    max(prediction) FILTER (channel = 'cpu_usage') AS cpu_usage,
    max(prediction) FILTER (channel = 'mem_usage') AS mem_usage,
    max(prediction) FILTER (channel = 'net_rate') AS net_rate,
    max(prediction) FILTER (channel = 'request_rate') AS request_rate,
    max(prediction) FILTER (channel = 'prediction_time') AS prediction_time
FROM forecasts
GROUP BY origin_id, step, node
