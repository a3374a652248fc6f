-- Each node's best smoothing factor.
WITH series AS (
    SELECT *, row_number() OVER (PARTITION BY node ORDER BY ts, reading_id) - 1 AS row_no,
        count(*) OVER (PARTITION BY node) AS n
    FROM node_series
    WHERE node IS NOT NULL
        AND isfinite(prediction_time)
),
trials AS (
    SELECT node, n, states, unnest(range(1, 10)) / 10 AS alpha
    FROM (SELECT node, n, list([prediction_time, 0] ORDER BY row_no) AS states FROM series WHERE n > 1 GROUP BY node, n)
),
replayed AS (
    SELECT node, n, alpha,
        list_reduce(states, lambda s, x: [s[1] + alpha * (x[1] - s[1]), s[2] + (x[1] - s[1]) ^ 2]) AS outcome
    FROM trials
)
SELECT node, n AS readings, alpha, outcome[2] / (n - 1) AS mse, outcome[1] AS prediction
FROM replayed
QUALIFY row_number() OVER (PARTITION BY node ORDER BY round(mse, 9), alpha) = 1
