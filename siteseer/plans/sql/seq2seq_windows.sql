-- Encoder and decoder windows with calendar marks.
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
marked AS (
    SELECT *, make_timestamp(epoch_us(ts)) AS t, [
        cpu_usage, mem_usage, net_rate, request_rate, prediction_time,
        hour(t) / 23 - 0.5, (isodow(t) - 1) / 6 - 0.5, (day(t) - 1) / 30 - 0.5, (dayofyear(t) - 1) / 365 - 0.5
    ] AS numbers
    FROM series
),
windows AS (
    SELECT *, reading_id AS origin_id,
        list(numbers)
            OVER (in_order ROWS BETWEEN 9 PRECEDING AND 3 FOLLOWING) AS w
    FROM marked
    WINDOW in_order AS (PARTITION BY node ORDER BY row_no)
    QUALIFY len(w) = 13
)
SELECT origin_id, node, row_no - 9 AS window_no,
    list_transform(w[1:10], lambda r: r[1:5]) AS x, list_transform(w[5:13], lambda r: r[1:5]) AS y,
    list_transform(w[1:10], lambda r: r[6:9]) AS x_marks, list_transform(w[5:13], lambda r: r[6:9]) AS y_marks
FROM windows
