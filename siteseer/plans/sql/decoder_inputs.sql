-- A decoder's start sequences for every window.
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
)
SELECT origin_id, node, w[5:10] || [0, 0, 0] AS with_zeros, w[5:10] || [1, 1, 1] AS with_ones,
    w[5:10] || [list_avg(w), list_avg(w), list_avg(w)] AS with_mean
FROM windows
