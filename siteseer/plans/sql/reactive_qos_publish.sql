-- Mean latency per cluster in each application's newest export.
WITH files AS (
    SELECT *, regexp_split_to_array(file_text, '\r?\n') AS file_lines, string_split(file_lines[1], ';') AS names
    FROM export_files
    WHERE ends_with(file_path, '.csv')
),
newest AS (
    SELECT * FROM files QUALIFY row_number() OVER (PARTITION BY app ORDER BY modified_at DESC, file_path DESC) = 1
),
data_lines AS (
    SELECT *, string_split(line, ';') AS fields
    FROM (
        SELECT file_path, app, modified_at, names,
            unnest(file_lines) AS line, generate_subscripts(file_lines, 1) AS line_no
        FROM newest
        WHERE list_contains(names, 'cluster')
    )
    WHERE line_no > 1 AND line <> ''
),
readings AS (
    SELECT app, file_path, coalesce(nullif(fields[list_position(names, 'cluster')], ''), 'no_cluster') AS cluster_id,
        list_position(names, 'pipelines_status_realtime_pipeline_latency') AS place,
        if(place IS NULL, '0', fields[place]) AS cell,
        if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(cell AS DOUBLE)),
            try_cast(cell AS DOUBLE), NULL) AS latency
    FROM data_lines
),
means AS (
    SELECT app, cluster_id, file_path, avg(latency) AS latency FROM readings WHERE latency IS NOT NULL GROUP BY 1, 2, 3
)
SELECT app, cluster_id, file_path,
    (row_number() OVER (PARTITION BY app ORDER BY cluster_id) - 1)::INTEGER AS cluster_no, latency,
    latency > 0 AND row_number() OVER (PARTITION BY app ORDER BY latency DESC, cluster_id) = 1 AS is_worst
FROM means
