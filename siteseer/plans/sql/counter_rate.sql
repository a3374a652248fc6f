-- The growth of every counter over the minute before each sample.
WITH points AS (
    SELECT metric, cluster_id, coalesce(array_to_string(list_transform(
            list_filter(list_sort(map_entries(label_set)), lambda e: e.value IS NOT NULL),
            lambda e: e.key || '=' || e.value
        ), ','), '') AS series_labels, ts, max(sample_value) AS sample_value
    FROM metric_samples
    WHERE isfinite(sample_value) AND ends_with(metric, '_total')
    GROUP BY ALL
),
recent AS (
    SELECT p.metric, p.cluster_id, p.series_labels, p.ts, e.ts AS sample_ts, e.sample_value,
        lag(e.sample_value) OVER (PARTITION BY p.metric, p.cluster_id, p.series_labels, p.ts ORDER BY e.ts) AS previous
    FROM points p JOIN points e
        ON e.metric = p.metric AND e.cluster_id IS NOT DISTINCT FROM p.cluster_id AND e.series_labels = p.series_labels
        AND e.ts > p.ts - INTERVAL 60 SECONDS AND e.ts <= p.ts
)
SELECT metric, cluster_id, series_labels, ts, count(*) AS samples, count(*) FILTER (sample_value < previous) AS resets,
    sum(if(sample_value < previous, sample_value, sample_value - previous))
        / nullif((epoch_us(max(sample_ts)) - epoch_us(min(sample_ts))) / 1e6, 0) AS rate
FROM recent
GROUP BY metric, cluster_id, series_labels, ts
