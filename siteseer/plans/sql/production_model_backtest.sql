-- Test errors of the production linear models and of the last value.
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
            OVER (in_order ROWS BETWEEN 9 PRECEDING AND 3 FOLLOWING) AS w
    FROM series
    WINDOW in_order AS (PARTITION BY node ORDER BY row_no)
    QUALIFY len(w) = 13
),
production AS (
    SELECT model_name, weights, if(model_name = 'dlinear', 66, 33) AS wanted
    FROM shared_models
    WHERE model_name IN ('linear', 'nlinear', 'dlinear') AND stage = 'Production'
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version_no DESC, model_id DESC) = 1
),
forecasters AS (
    SELECT model_name AS forecaster, weights, unnest([1, 2, 3]) AS step
    FROM production
    WHERE len(weights) = wanted AND len(list_filter(weights, lambda v: isfinite(v))) = wanted
    UNION ALL
    SELECT 'naive', NULL, unnest([1, 2, 3])
),
tested AS (
    SELECT w, w[1:10] AS x, list_transform(x, lambda v: v - prediction_time) AS d, list_transform(
        range(1, 11), lambda i: list_avg(list_transform(range(-12, 13), lambda j: w[least(greatest(i + j, 1), 10)]))
    ) AS trend
    FROM windows
    WHERE row_no + 1 >= n - floor(0.2::DOUBLE * n)
),
errors AS (
    SELECT forecaster, w[10 + step] AS actual, CASE forecaster
        WHEN 'naive' THEN w[10]
        WHEN 'linear' THEN list_dot_product(x, weights[11 * step - 10:11 * step - 1]) + weights[11 * step]
        WHEN 'nlinear' THEN list_dot_product(d, weights[11 * step - 10:11 * step - 1]) + weights[11 * step] + w[10]
        ELSE list_dot_product(seasonal, weights[11 * step - 10:11 * step - 1]) + weights[11 * step]
            + list_dot_product(trend, weights[11 * step + 23:11 * step + 32]) + weights[11 * step + 33]
    END - actual AS e
    FROM (SELECT *, list_transform(x, lambda v, i: v - trend[i]) AS seasonal FROM tested), forecasters
)
SELECT forecaster, count(*) // 3 AS windows, avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(mse) AS rmse,
    sqrt(mse / nullif(var_pop(actual), 0)) AS rse
FROM errors
GROUP BY forecaster
