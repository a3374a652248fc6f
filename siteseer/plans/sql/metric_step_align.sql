-- Every series on a 30-second grid.
WITH points AS (
    SELECT metric, cluster_id, coalesce(array_to_string(list_transform(
            list_filter(list_sort(map_entries(label_set)), lambda e: e.value IS NOT NULL),
            lambda e: e.key || '=' || e.value
        ), ','), '') AS series_labels, ts, max(sample_value) AS sample_value
    FROM metric_samples
    WHERE isfinite(sample_value)
    GROUP BY ALL
),
reach AS (
    SELECT *, to_timestamp(((epoch_us(ts) + 29999999) // 30000000 + ahead) * 30) AS grid_ts
    FROM (SELECT *, unnest(range(10)) AS ahead FROM points)
),
levels AS (
    SELECT * FROM reach
    QUALIFY row_number() OVER (PARTITION BY metric, cluster_id, series_labels, grid_ts ORDER BY ts DESC) = 1
)
SELECT metric, cluster_id, series_labels, grid_ts AS ts, levels.ts AS sample_ts, sample_value FROM levels
