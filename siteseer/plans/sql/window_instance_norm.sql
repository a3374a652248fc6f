-- Every window and channel normalised by its own statistics.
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
        list(val)
            OVER (in_order ROWS BETWEEN 9 PRECEDING AND 0 FOLLOWING) AS w
    FROM channels
    WINDOW in_order AS (PARTITION BY node, channel ORDER BY row_no)
    QUALIFY len(w) = 10
),
described AS (
    SELECT *, list_avg(w) AS centre, sqrt(list_var_pop(w) + 0.00001) AS spread FROM windows
)
SELECT origin_id, channel, node, centre, spread, list_transform(w, lambda v: (v - centre) / spread) AS normalised
FROM described
