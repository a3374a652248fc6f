-- The production decomposition forecast of every window.
WITH series AS (
    SELECT *, row_number() OVER (PARTITION BY node ORDER BY ts, reading_id) - 1 AS row_no,
        count(*) OVER (PARTITION BY node) AS n
    FROM node_series
    WHERE node IS NOT NULL
        AND isfinite(prediction_time)
),
windows AS (
    SELECT *, reading_id AS origin_id,
        list(prediction_time)
            OVER (in_order ROWS BETWEEN 9 PRECEDING AND 0 FOLLOWING) AS w
    FROM series
    WINDOW in_order AS (PARTITION BY node ORDER BY row_no)
    QUALIFY len(w) = 10
),
model AS (
    SELECT weights, unnest([1, 2, 3]) AS step
    FROM (
        SELECT weights FROM shared_models
        WHERE model_name = 'dlinear' AND stage = 'Production'
        ORDER BY version_no DESC, model_id DESC
        LIMIT 1
    )
    WHERE len(weights) = 66 AND len(list_filter(weights, lambda v: isfinite(v))) = 66
),
trends AS (
    SELECT *, list_transform(
        range(1, 11), lambda i: list_avg(list_transform(range(-12, 13), lambda j: w[least(greatest(i + j, 1), 10)]))
    ) AS trend
    FROM windows
),
parts AS (
    SELECT *, list_transform(w, lambda v, i: v - trend[i]) AS seasonal FROM trends
)
SELECT origin_id, step, node,
    list_dot_product(seasonal, weights[11 * step - 10:11 * step - 1]) + weights[11 * step] AS seasonal_part,
    list_dot_product(trend, weights[11 * step + 23:11 * step + 32]) + weights[11 * step + 33] AS trend_part,
    seasonal_part + trend_part AS prediction
FROM parts, model
