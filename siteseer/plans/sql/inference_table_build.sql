-- Gap-free means per export, cluster and time, for the clusters that pass the gates.
WITH clean AS (
    SELECT * REPLACE (
        if(isfinite(pipelines_status_avg_fps), pipelines_status_avg_fps, NULL)
            AS pipelines_status_avg_fps,
        if(isfinite(pipelines_status_avg_pipeline_latency), pipelines_status_avg_pipeline_latency, NULL)
            AS pipelines_status_avg_pipeline_latency,
        if(isfinite(pipelines_status_realtime_pipeline_latency), pipelines_status_realtime_pipeline_latency, NULL)
            AS pipelines_status_realtime_pipeline_latency,
        if(isfinite(node_cpu_usage), node_cpu_usage, NULL)
            AS node_cpu_usage,
        if(isfinite(node_mem_usage), node_mem_usage, NULL)
            AS node_mem_usage,
        if(isfinite(pipelines_server_cpu_usage), pipelines_server_cpu_usage, NULL)
            AS pipelines_server_cpu_usage,
        if(isfinite(pipelines_server_mem_usage), pipelines_server_mem_usage, NULL)
            AS pipelines_server_mem_usage
    )
    FROM telemetry
    WHERE cluster_id IS NOT NULL
),
first_usage AS (
    SELECT app, run_at, cluster_id, ts,
        node_cpu_usage, node_mem_usage, pipelines_server_cpu_usage, pipelines_server_mem_usage
    FROM clean
    WHERE coalesce(node_cpu_usage, node_mem_usage, pipelines_server_cpu_usage, pipelines_server_mem_usage) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app, run_at, cluster_id, ts ORDER BY row_id) = 1
),
attached AS (
    SELECT app, run_at, cluster_id, ts, row_id, pipeline_id,
        pipelines_status_avg_fps AS avg_fps, pipelines_status_avg_pipeline_latency AS avg_latency,
        pipelines_status_realtime_pipeline_latency AS latency,
        u.node_cpu_usage, u.node_mem_usage, u.pipelines_server_cpu_usage, u.pipelines_server_mem_usage
    FROM clean LEFT JOIN first_usage u USING (app, run_at, cluster_id, ts)
    WHERE pipeline_id IS NOT NULL
),
cells AS (
    SELECT *
    FROM (
        SELECT row_id, app, run_at, cluster_id,
            row_number() OVER (PARTITION BY app, run_at, cluster_id ORDER BY row_id) AS pos,
            node_cpu_usage, node_mem_usage, pipelines_server_cpu_usage, pipelines_server_mem_usage
        FROM attached
    ) UNPIVOT INCLUDE NULLS (val FOR col IN (
        node_cpu_usage, node_mem_usage, pipelines_server_cpu_usage, pipelines_server_mem_usage
    ))
),
neighbours AS (
    SELECT *,
        last_value(val IGNORE NULLS) OVER upto AS left_val, max(if(val IS NULL, NULL, pos)) OVER upto AS left_pos,
        last_value(val IGNORE NULLS) OVER down AS right_val, min(if(val IS NULL, NULL, pos)) OVER down AS right_pos
    FROM cells
    WINDOW upto AS (PARTITION BY app, run_at, cluster_id, col ORDER BY pos),
        down AS (PARTITION BY app, run_at, cluster_id, col ORDER BY pos DESC)
),
filled_cells AS (
    SELECT row_id, col, val IS NULL AS was_null, coalesce(
        val, left_val + (right_val - left_val) * (pos - left_pos) / (right_pos - left_pos), left_val, right_val
    ) AS filled
    FROM neighbours
),
filled AS (
    SELECT row_id, count(*) FILTER (was_null AND filled IS NOT NULL) AS filled_cells,
        max(filled) FILTER (col = 'node_cpu_usage') AS node_cpu_usage,
        max(filled) FILTER (col = 'node_mem_usage') AS node_mem_usage,
        max(filled) FILTER (col = 'pipelines_server_cpu_usage') AS pipelines_server_cpu_usage,
        max(filled) FILTER (col = 'pipelines_server_mem_usage') AS pipelines_server_mem_usage
    FROM filled_cells
    GROUP BY row_id
),
means AS (
    SELECT app, run_at, cluster_id, ts, avg(avg_fps) AS avg_fps, avg(avg_latency) AS avg_latency,
        avg(f.node_cpu_usage) AS node_cpu_usage,
        avg(f.node_mem_usage) AS node_mem_usage,
        avg(f.pipelines_server_cpu_usage) AS pipelines_server_cpu_usage,
        avg(f.pipelines_server_mem_usage) AS pipelines_server_mem_usage,
        count(*) AS number_pipelines, avg(latency) AS latency
    FROM attached JOIN filled f USING (row_id)
    GROUP BY app, run_at, cluster_id, ts
)
SELECT * FROM means
WINDOW c AS (PARTITION BY app, run_at, cluster_id)
QUALIFY count(*) OVER c >= 10 AND epoch(max(ts) OVER c) - epoch(min(ts) OVER c) >= 270
    AND bool_and(avg_fps + avg_latency + latency IS NOT NULL) OVER c
    AND bool_and(node_cpu_usage IS NOT NULL) OVER c
    AND bool_and(node_mem_usage IS NOT NULL) OVER c
    AND bool_and(pipelines_server_cpu_usage IS NOT NULL) OVER c
    AND bool_and(pipelines_server_mem_usage IS NOT NULL) OVER c
