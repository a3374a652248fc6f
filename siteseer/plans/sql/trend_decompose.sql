-- Every node's target as a moving average and a remainder.
WITH series AS (
    SELECT *, row_number() OVER (PARTITION BY node ORDER BY ts, reading_id) - 1 AS row_no,
        count(*) OVER (PARTITION BY node) AS n
    FROM node_series
    WHERE node IS NOT NULL
        AND isfinite(prediction_time)
),
reached AS (
    SELECT *, least(greatest(row_no + distance, 0), n - 1) AS other_no
    FROM (SELECT *, unnest(range(-12, 13)) AS distance FROM series)
)
SELECT r.reading_id, r.node, r.ts, r.prediction_time, avg(o.prediction_time) AS trend,
    r.prediction_time - trend AS seasonal
FROM reached r JOIN series o ON o.node = r.node AND o.row_no = r.other_no
GROUP BY r.reading_id, r.node, r.ts, r.prediction_time
