-- Exponential smoothing with a trend along each node's series.
WITH RECURSIVE series AS (
    SELECT *, row_number() OVER (PARTITION BY node ORDER BY ts, reading_id) - 1 AS row_no,
        count(*) OVER (PARTITION BY node) AS n
    FROM node_series
    WHERE node IS NOT NULL
        AND isfinite(prediction_time)
),
states AS (
    SELECT reading_id, node, row_no, prediction_time AS smoothed, 0::DOUBLE AS trend FROM series WHERE row_no = 0
    UNION ALL
    SELECT s.reading_id, s.node, s.row_no, 0.5 * s.prediction_time + 0.5 * (p.smoothed + p.trend) AS updated,
        0.1 * (updated - p.smoothed) + 0.9 * p.trend
    FROM states p JOIN series s ON s.node = p.node AND s.row_no = p.row_no + 1
)
SELECT reading_id, node, smoothed AS "level", smoothed + trend AS forecast_1, smoothed + 10 * trend AS forecast_10
FROM states
