-- The production last-value-centred forecast of every window.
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
        WHERE model_name = 'nlinear' AND stage = 'Production'
        ORDER BY version_no DESC, model_id DESC
        LIMIT 1
    )
    WHERE len(weights) = 33 AND len(list_filter(weights, lambda v: isfinite(v))) = 33
),
centred AS (
    SELECT *, list_transform(w, lambda v: v - prediction_time) AS d FROM windows
)
SELECT origin_id, step, node,
    list_dot_product(d, weights[11 * step - 10:11 * step - 1]) + weights[11 * step] + prediction_time AS prediction
FROM centred, model
