-- Each cluster's user CPU usage per minute.
WITH points AS (
    SELECT metric, coalesce(cluster_id, 'no_cluster') AS cluster_id, list_sort(map_entries(label_set)) AS labels, ts,
        max(sample_value) AS sample_value
    FROM metric_samples
    WHERE isfinite(sample_value) AND metric = 'node_cpu_seconds_total' AND label_set['mode'] = 'user'
    GROUP BY 1, 2, 3, 4
),
in_minutes AS (
    SELECT *, to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start,
        lag(sample_value) OVER (PARTITION BY cluster_id, labels, window_start ORDER BY ts) AS previous
    FROM points
),
rates AS (
    SELECT window_start, cluster_id,
        sum(if(sample_value < previous, sample_value, sample_value - previous))
            / nullif((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6, 0) AS rate
    FROM in_minutes
    GROUP BY window_start, cluster_id, labels
    HAVING count(*) > 1
)
SELECT window_start, cluster_id, count(*) AS series_count, sum(rate) AS node_cpu_usage
FROM rates
GROUP BY window_start, cluster_id
