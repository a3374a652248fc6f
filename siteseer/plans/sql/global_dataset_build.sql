-- The standardised rows of every split, with lookback.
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
labelled AS (
    SELECT *
    FROM (
        SELECT *, floor(0.7::DOUBLE * n) AS a, floor(0.2::DOUBLE * n) AS c,
            unnest(['train', 'val', 'test']) AS split_name
        FROM series
    )
    WHERE a >= 10 AND CASE split_name
        WHEN 'train' THEN row_no < a
        WHEN 'val' THEN row_no >= a - 10 AND row_no < n - c
        ELSE row_no >= n - c - 10
    END
),
scaler AS (
    SELECT
        avg(cpu_usage) AS mean_1,
        if(min(cpu_usage) = max(cpu_usage), 1, stddev_pop(cpu_usage)) AS deviation_1,
        avg(mem_usage) AS mean_2,
        if(min(mem_usage) = max(mem_usage), 1, stddev_pop(mem_usage)) AS deviation_2,
        avg(net_rate) AS mean_3,
        if(min(net_rate) = max(net_rate), 1, stddev_pop(net_rate)) AS deviation_3,
        avg(request_rate) AS mean_4,
        if(min(request_rate) = max(request_rate), 1, stddev_pop(request_rate)) AS deviation_4,
        avg(prediction_time) AS mean_5,
        if(min(prediction_time) = max(prediction_time), 1, stddev_pop(prediction_time)) AS deviation_5
    FROM labelled
    WHERE split_name = 'train'
)
SELECT reading_id, split_name, node, dense_rank() OVER (ORDER BY node) - 1 AS node_slot, row_no, ts,
    (cpu_usage - mean_1) / deviation_1 AS cpu_usage,
    (mem_usage - mean_2) / deviation_2 AS mem_usage,
    (net_rate - mean_3) / deviation_3 AS net_rate,
    (request_rate - mean_4) / deviation_4 AS request_rate,
    (prediction_time - mean_5) / deviation_5 AS prediction_time
FROM labelled, scaler
