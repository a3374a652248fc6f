-- Every intact version of the dense network, measured on each node's windows and applied to its newest.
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
        list(val) OVER (in_order ROWS BETWEEN 9 PRECEDING AND 0 FOLLOWING) AS w,
        list(val) OVER (in_order ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS later
    FROM channels
    WINDOW in_order AS (PARTITION BY node, channel ORDER BY row_no)
    QUALIFY len(w) = 10
),
described AS (
    SELECT *, list_avg(w) AS centre, sqrt(list_var_pop(w) + 0.00001) AS spread FROM windows
),
model AS (
    SELECT model_id, version_no, weights, unnest([1, 2, 3]) AS step
    FROM shared_models
    WHERE model_name = 'dense' AND len(weights) = 435 AND len(list_filter(weights, lambda v: isfinite(v))) = 435
),
inputs AS (
    SELECT origin_id, node, list((w[i] - centre) / spread ORDER BY i, place) AS x,
        arg_max(centre, place) AS target_centre, arg_max(spread, place) AS target_spread,
        max(later) FILTER (place = 5 AND len(later) = 3) AS targets, bool_or(row_no = n - 1) AS is_newest
    FROM (
        SELECT *, unnest(range(1, 11)) AS i,
            list_position(['cpu_usage', 'mem_usage', 'net_rate', 'request_rate', 'prediction_time'], channel) AS place
        FROM described
    )
    GROUP BY origin_id, node
),
scored AS (
    SELECT model_id, node, step, version_no, is_newest, targets[step] AS actual,
        target_centre + target_spread * (weights[408 + 9 * step] + list_dot_product(
            list_transform(
                range(1, 9),
                lambda u: greatest(list_dot_product(x, weights[51 * u - 50:51 * u - 1]) + weights[51 * u], 0)
            ),
            weights[400 + 9 * step:407 + 9 * step]
        )) AS estimate
    FROM inputs, model
)
SELECT model_id, node, step, version_no, max(estimate) FILTER (is_newest) AS prediction, count(actual) AS windows,
    avg(abs(estimate - actual)) AS mae, avg((estimate - actual) ** 2) AS mse
FROM scored
GROUP BY model_id, node, step, version_no
