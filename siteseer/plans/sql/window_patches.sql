-- Every 96-row window as twelve overlapping patches.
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
)
SELECT origin_id, node,
    list_transform(range(12), lambda p: list_transform(range(1, 17), lambda i: w[least(8 * p + i, 96)])) AS patches
FROM windows
