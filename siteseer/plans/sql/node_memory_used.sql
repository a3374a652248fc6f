-- Total and used memory of every node at every complete scrape.
WITH points AS (
    SELECT metric, cluster_id, coalesce(array_to_string(list_transform(
            list_filter(list_sort(map_entries(label_set)), lambda e: e.value IS NOT NULL),
            lambda e: e.key || '=' || e.value
        ), ','), '') AS series_labels, ts, max(sample_value) AS sample_value
    FROM metric_samples
    WHERE isfinite(sample_value)
    GROUP BY ALL
)
SELECT ts, cluster_id, series_labels, max(sample_value) FILTER (metric = 'node_memory_MemTotal_bytes') AS total_bytes,
    max(sample_value) FILTER (metric = 'node_memory_MemTotal_bytes')
        - max(sample_value) FILTER (metric = 'node_memory_MemFree_bytes')
        - max(sample_value) FILTER (metric = 'node_memory_Buffers_bytes')
        - max(sample_value) FILTER (metric = 'node_memory_Cached_bytes')
        - max(sample_value) FILTER (metric = 'node_memory_SReclaimable_bytes') AS used_bytes
FROM points
GROUP BY ts, cluster_id, series_labels
HAVING used_bytes IS NOT NULL
