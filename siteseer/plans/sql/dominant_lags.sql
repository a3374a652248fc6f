-- The strongest circular lags of every 96-row window.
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
            OVER (in_order ROWS BETWEEN 95 PRECEDING AND 0 FOLLOWING) AS w
    FROM series
    WINDOW in_order AS (PARTITION BY node ORDER BY row_no)
    QUALIFY len(w) = 96
),
centred AS (
    SELECT origin_id, node, w, list_transform(w, lambda v: v - centre) AS d
    FROM (SELECT *, list_avg(w) AS centre FROM windows WHERE list_min(w) < list_max(w))
),
best AS (
    SELECT origin_id, k, list_dot_product(d, d[k + 1:] || d[:k]) / list_dot_product(d, d) AS score,
        row_number() OVER (PARTITION BY origin_id ORDER BY round(score, 8) DESC, k) AS place
    FROM (SELECT origin_id, d, unnest(range(1, 49)) AS k FROM centred)
    QUALIFY place <= 4
),
weighted AS (
    SELECT origin_id, list(k::INTEGER ORDER BY place) AS lags, list(weight ORDER BY place) AS lag_weights
    FROM (SELECT *, exp(score) / sum(exp(score)) OVER (PARTITION BY origin_id) AS weight FROM best)
    GROUP BY origin_id
)
SELECT origin_id, node, lags, lag_weights, list_transform(
    range(96), lambda i: list_dot_product(lag_weights, list_transform(lags, lambda k: w[(i + k) % 96 + 1]))
) AS blended
FROM centred JOIN weighted USING (origin_id)
