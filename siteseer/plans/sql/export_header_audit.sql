-- The layout of every export's header.
WITH files AS (
    SELECT *, regexp_split_to_array(file_text, '\r?\n') AS file_lines, string_split(file_lines[1], ';') AS names
    FROM export_files
    WHERE ends_with(file_path, '.csv')
),
parts AS (
    SELECT 'timestamp;cluster' AS key_names,
        concat_ws(';',
            'pipeline_id', 'pipelines_status_avg_fps', 'pipelines_status_avg_pipeline_latency',
            'pipelines_status_count_pipeline_latency', 'pipelines_status_elapsed_time',
            'pipelines_status_frame_count', 'pipelines_status_realtime_pipeline_latency',
            'pipelines_status_start_time', 'pipelines_status_sum_pipeline_latency', 'pipelines_status_idelta_fps'
        ) AS status_names,
        concat_ws(';',
            'node_cpu_usage', 'node_mem_usage', 'pipelines_server_cpu_usage', 'pipelines_server_mem_usage'
        ) AS usage_names
),
judged AS (
    SELECT *, CASE
        WHEN file_text IS NULL THEN 'unreadable'
        WHEN file_text = '' THEN 'empty'
        ELSE CASE trim(file_lines[1], ' ')
            WHEN (SELECT concat_ws(';', key_names, status_names, usage_names) FROM parts) THEN 'full'
            WHEN (SELECT concat_ws(';', key_names, usage_names) FROM parts) THEN 'usage_only'
            WHEN (SELECT concat_ws(';', key_names, status_names) FROM parts) THEN 'status_only'
            WHEN (SELECT key_names FROM parts) THEN 'keys_only'
            ELSE 'other'
        END
    END AS verdict
    FROM files
)
SELECT file_path, verdict, verdict IN ('full', 'usage_only') AS accepted,
    coalesce(len(list_filter(file_lines[2:], lambda line: line <> '')), 0) AS data_lines
FROM judged
