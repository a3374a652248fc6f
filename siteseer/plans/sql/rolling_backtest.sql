-- The errors of two forecasters on each node's test windows.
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
forecasts AS (
    SELECT node, w, unnest(['naive', 'smoothing']) AS forecaster,
        unnest([w[10], list_reduce(w[1:10], lambda smoothed, v: (smoothed + v) / 2)]) AS prediction
    FROM windows
    WHERE row_no + 1 >= n - floor(0.2::DOUBLE * n)
),
errors AS (
    SELECT *, prediction - actual AS e FROM (SELECT *, unnest(w[11:13]) AS actual FROM forecasts)
)
SELECT node, forecaster, count(*) // 3 AS windows, avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(mse) AS rmse,
    if(bool_or(actual = 0), NULL, avg(abs(e / actual))) AS mape,
    if(min(actual) = max(actual), NULL, sqrt(mse / var_pop(actual))) AS rse
FROM errors
GROUP BY node, forecaster
