-- The sparse wide telemetry table on a 30-second grid.
WITH points AS (
    SELECT metric, cluster_id, list_sort(map_entries(label_set)) AS labels, ts,
        max(sample_value) AS sample_value
    FROM metric_samples
    WHERE isfinite(sample_value)
    GROUP BY 1, 2, 3, 4
),
reach AS (
    SELECT *, to_timestamp(((epoch_us(ts) + 29999999) // 30000000 + ahead) * 30) AS grid_ts
    FROM (SELECT *, unnest(range(10)) AS ahead FROM points)
),
levels AS (
    SELECT * FROM reach
    QUALIFY row_number() OVER (PARTITION BY metric, cluster_id, labels, grid_ts ORDER BY ts DESC) = 1
),
recent AS (
    SELECT *, lag(sample_value) OVER (PARTITION BY metric, cluster_id, labels, grid_ts ORDER BY ts) AS previous
    FROM reach
    WHERE ahead < 2
),
rates AS (
    SELECT metric, cluster_id, labels, grid_ts,
        sum(if(sample_value < previous, sample_value, sample_value - previous))
            / nullif((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6, 0) AS rate
    FROM recent
    GROUP BY metric, cluster_id, labels, grid_ts
    HAVING count(*) > 1
),
memory_used AS (
    SELECT grid_ts, cluster_id,
        max(sample_value) FILTER (metric = 'node_memory_MemTotal_bytes')
            - max(sample_value) FILTER (metric = 'node_memory_MemFree_bytes')
            - max(sample_value) FILTER (metric = 'node_memory_Buffers_bytes')
            - max(sample_value) FILTER (metric = 'node_memory_Cached_bytes')
            - max(sample_value) FILTER (metric = 'node_memory_SReclaimable_bytes') AS used
    FROM levels
    GROUP BY grid_ts, cluster_id, labels
    HAVING used IS NOT NULL
),
cells AS (
    SELECT grid_ts, cluster_id, map_from_entries(labels)['pipeline_id'] AS pipeline_id, metric AS col,
        max(sample_value) AS val
    FROM levels
    WHERE map_from_entries(labels)['pipeline_state'] = 'RUNNING' AND pipeline_id IS NOT NULL AND metric IN (
        'pipelines_status_avg_fps',
        'pipelines_status_avg_pipeline_latency',
        'pipelines_status_count_pipeline_latency',
        'pipelines_status_elapsed_time',
        'pipelines_status_frame_count',
        'pipelines_status_realtime_pipeline_latency',
        'pipelines_status_start_time',
        'pipelines_status_sum_pipeline_latency',
        'pipelines_status_idelta_fps'
    )
    GROUP BY 1, 2, 3, 4
    UNION ALL
    SELECT grid_ts, cluster_id, NULL, 'node_cpu_usage', sum(rate) FROM rates
    WHERE metric = 'node_cpu_seconds_total' AND map_from_entries(labels)['mode'] = 'user'
    GROUP BY 1, 2
    UNION ALL
    SELECT grid_ts, cluster_id, NULL, 'node_mem_usage', sum(used) FROM memory_used GROUP BY 1, 2
    UNION ALL
    SELECT grid_ts, cluster_id, NULL, 'pipelines_server_cpu_usage', avg(rate) FROM rates
    WHERE metric = 'container_cpu_usage_seconds_total'
        AND map_from_entries(labels)['container'] = 'video-server' AND map_from_entries(labels)['service'] = 'kubelet'
    GROUP BY 1, 2
    UNION ALL
    SELECT grid_ts, cluster_id, NULL, 'pipelines_server_mem_usage', avg(sample_value) FROM levels
    WHERE metric = 'container_memory_working_set_bytes'
        AND map_from_entries(labels)['container'] = 'video-server' AND map_from_entries(labels)['service'] = 'kubelet'
    GROUP BY 1, 2
)
SELECT grid_ts AS ts, cluster_id, pipeline_id,
    max(val) FILTER (col = 'pipelines_status_avg_fps') AS pipelines_status_avg_fps,
    max(val) FILTER (col = 'pipelines_status_avg_pipeline_latency') AS pipelines_status_avg_pipeline_latency,
    max(val) FILTER (col = 'pipelines_status_count_pipeline_latency') AS pipelines_status_count_pipeline_latency,
    max(val) FILTER (col = 'pipelines_status_elapsed_time') AS pipelines_status_elapsed_time,
    max(val) FILTER (col = 'pipelines_status_frame_count') AS pipelines_status_frame_count,
    max(val) FILTER (col = 'pipelines_status_realtime_pipeline_latency') AS pipelines_status_realtime_pipeline_latency,
    max(val) FILTER (col = 'pipelines_status_start_time') AS pipelines_status_start_time,
    max(val) FILTER (col = 'pipelines_status_sum_pipeline_latency') AS pipelines_status_sum_pipeline_latency,
    max(val) FILTER (col = 'pipelines_status_idelta_fps') AS pipelines_status_idelta_fps,
    max(val) FILTER (col = 'node_cpu_usage') AS node_cpu_usage,
    max(val) FILTER (col = 'node_mem_usage') AS node_mem_usage,
    max(val) FILTER (col = 'pipelines_server_cpu_usage') AS pipelines_server_cpu_usage,
    max(val) FILTER (col = 'pipelines_server_mem_usage') AS pipelines_server_mem_usage
FROM cells
GROUP BY 1, 2, 3
