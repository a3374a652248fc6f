-- Correlation scores of the last-value forecast per step.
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
            OVER (in_order ROWS BETWEEN 9 PRECEDING AND 3 FOLLOWING) AS w
    FROM channels
    WINDOW in_order AS (PARTITION BY node, channel ORDER BY row_no)
    QUALIFY len(w) = 13
),
centred AS (
    SELECT step, channel, w[10 + step] - avg(w[10 + step]) OVER cell AS a, w[10] - avg(w[10]) OVER cell AS b
    FROM (SELECT *, unnest([1, 2, 3]) AS step FROM windows WHERE row_no + 1 >= n - floor(0.2::DOUBLE * n))
    WINDOW cell AS (PARTITION BY step, channel)
),
sums AS (
    SELECT step, count(*) AS windows, sum(a * b) AS u, sqrt(sum((a * b) ^ 2)) AS d, sqrt(sum(a * a) * sum(b * b)) AS p
    FROM centred
    GROUP BY step, channel
)
SELECT step, max(windows) AS windows, if(min(d) = 0, NULL, avg(u / d)) AS corr_plain,
    avg(0.01 * u / (d + 1e-12)) AS corr_scaled, if(min(p) = 0, NULL, avg(u / p)) AS corr_pearson
FROM sums
GROUP BY step
