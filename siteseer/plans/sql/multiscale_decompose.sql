-- All channels as the mean of three moving averages and a remainder.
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
reached AS (
    SELECT *, least(greatest(row_no + distance, 0), n - 1) AS other_no
    FROM (SELECT *, unnest(range(-24, 25)) AS distance FROM channels)
)
SELECT r.reading_id, r.channel, r.node,
    (avg(o.val) FILTER (abs(distance) <= 6) + avg(o.val) FILTER (abs(distance) <= 12) + avg(o.val)) / 3 AS trend,
    r.val - trend AS seasonal
FROM reached r JOIN channels o ON o.node = r.node AND o.channel = r.channel AND o.row_no = r.other_no
GROUP BY r.reading_id, r.channel, r.node, r.val
