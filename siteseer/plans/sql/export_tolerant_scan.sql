-- The rows of all exports by column name, with null for what does not parse.
WITH files AS (
    SELECT *, regexp_split_to_array(file_text, '\r?\n') AS file_lines, string_split(file_lines[1], ';') AS names
    FROM export_files
    WHERE ends_with(file_path, '.csv')
),
data_lines AS (
    SELECT *, string_split(line, ';') AS fields
    FROM (
        SELECT file_path, app, modified_at, names,
            unnest(file_lines) AS line, generate_subscripts(file_lines, 1) AS line_no
        FROM files
        WHERE list_contains(names, 'timestamp')
    )
    WHERE line_no > 1 AND line <> ''
),
cells AS (
    SELECT file_path, line_no, col, nullif(fields[list_position(names, col)], '') AS cell,
        if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(cell AS DOUBLE)),
            try_cast(cell AS DOUBLE), NULL) AS as_number,
        to_timestamp(CASE
            WHEN regexp_full_match(cell, '\d{1,10}') THEN try_cast(cell AS BIGINT)
            WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN epoch(try_strptime(cell, '%Y-%m-%d %H:%M:%S'))
        END) AS as_time, len(fields) = len(names) AS is_complete
    FROM (SELECT *, unnest(names) AS col FROM data_lines)
)
SELECT file_path, line_no,
    max(as_time) FILTER (col = 'timestamp') AS ts,
    max(cell) FILTER (col = 'cluster') AS cluster_id,
    max(cell) FILTER (col = 'pipeline_id') AS pipeline_id,
    max(as_number) FILTER (col = 'pipelines_status_avg_fps') AS pipelines_status_avg_fps,
    max(as_number) FILTER (col = 'pipelines_status_avg_pipeline_latency') AS pipelines_status_avg_pipeline_latency,
    max(as_number) FILTER (col = 'pipelines_status_count_pipeline_latency')
        AS pipelines_status_count_pipeline_latency,
    max(as_number) FILTER (col = 'pipelines_status_elapsed_time') AS pipelines_status_elapsed_time,
    max(as_number) FILTER (col = 'pipelines_status_frame_count') AS pipelines_status_frame_count,
    max(as_number) FILTER (col = 'pipelines_status_realtime_pipeline_latency')
        AS pipelines_status_realtime_pipeline_latency,
    max(as_time) FILTER (col = 'pipelines_status_start_time') AS pipelines_status_start_time,
    max(as_number) FILTER (col = 'pipelines_status_sum_pipeline_latency') AS pipelines_status_sum_pipeline_latency,
    max(as_number) FILTER (col = 'pipelines_status_idelta_fps') AS pipelines_status_idelta_fps,
    max(as_number) FILTER (col = 'node_cpu_usage') AS node_cpu_usage,
    max(as_number) FILTER (col = 'node_mem_usage') AS node_mem_usage,
    max(as_number) FILTER (col = 'pipelines_server_cpu_usage') AS pipelines_server_cpu_usage,
    max(as_number) FILTER (col = 'pipelines_server_mem_usage') AS pipelines_server_mem_usage
FROM cells
GROUP BY file_path, line_no
