-- The newest latency reading of every video stream and time.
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
),
data_lines AS (
    SELECT *, string_split(line, ';') AS fields
    FROM (
        SELECT file_path, app, modified_at, names,
            unnest(file_lines) AS line, generate_subscripts(file_lines, 1) AS line_no
        FROM judged
        WHERE verdict = 'full'
    )
    WHERE line_no > 1 AND line <> ''
),
readings AS (
    SELECT app, modified_at, file_path, line_no, coalesce(nullif(fields[2], ''), 'no_cluster') AS cluster_id,
        fields[3] AS pipeline_id, fields[9] AS cell,
        to_timestamp(CASE
            WHEN regexp_full_match(fields[1], '\d{1,10}') THEN try_cast(fields[1] AS BIGINT)
            WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN epoch(try_strptime(fields[1], '%Y-%m-%d %H:%M:%S'))
        END) AS ts,
        if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(cell AS DOUBLE)),
            try_cast(cell AS DOUBLE), NULL) AS latency
    FROM data_lines
    WHERE len(fields) = 16
)
SELECT app, ts, cluster_id, pipeline_id, file_path, line_no, latency
FROM readings
WHERE ts IS NOT NULL AND pipeline_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY app, ts, cluster_id, pipeline_id ORDER BY modified_at DESC, file_path DESC, line_no DESC
) = 1
