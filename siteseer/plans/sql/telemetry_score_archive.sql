-- One cleaned and scored row per cluster and time.
WITH clean AS (
    SELECT * REPLACE (
        if(isfinite(pipelines_status_avg_fps), pipelines_status_avg_fps, NULL)
            AS pipelines_status_avg_fps,
        if(isfinite(pipelines_status_avg_pipeline_latency), pipelines_status_avg_pipeline_latency, NULL)
            AS pipelines_status_avg_pipeline_latency,
        if(isfinite(pipelines_status_count_pipeline_latency), pipelines_status_count_pipeline_latency, NULL)
            AS pipelines_status_count_pipeline_latency,
        if(isfinite(pipelines_status_elapsed_time), pipelines_status_elapsed_time, NULL)
            AS pipelines_status_elapsed_time,
        if(isfinite(pipelines_status_frame_count), pipelines_status_frame_count, NULL)
            AS pipelines_status_frame_count,
        if(isfinite(pipelines_status_realtime_pipeline_latency), pipelines_status_realtime_pipeline_latency, NULL)
            AS pipelines_status_realtime_pipeline_latency,
        if(isfinite(pipelines_status_sum_pipeline_latency), pipelines_status_sum_pipeline_latency, NULL)
            AS pipelines_status_sum_pipeline_latency,
        if(isfinite(pipelines_status_idelta_fps), pipelines_status_idelta_fps, NULL)
            AS pipelines_status_idelta_fps,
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
last_rows AS (
    SELECT * FROM clean
    QUALIFY row_number() OVER (PARTITION BY app, run_at, cluster_id, ts ORDER BY row_id DESC) = 1
),
attached AS (
    SELECT app, run_at, cluster_id, ts, row_id, coalesce(pipeline_id, '0') AS pipeline_id,
        coalesce(pipelines_status_frame_count, 0) AS frames, coalesce(pipelines_status_elapsed_time, 0) AS elapsed,
        least(greatest(coalesce(pipelines_status_realtime_pipeline_latency, 0), 0), 1) AS latency,
        u.node_cpu_usage, u.node_mem_usage, u.pipelines_server_cpu_usage, u.pipelines_server_mem_usage
    FROM last_rows r JOIN first_usage u USING (app, run_at, cluster_id, ts)
    WHERE r.pipeline_id IS NULL
        OR pipelines_status_avg_fps IS NOT NULL
        AND pipelines_status_avg_pipeline_latency IS NOT NULL
        AND pipelines_status_count_pipeline_latency IS NOT NULL
        AND pipelines_status_elapsed_time IS NOT NULL
        AND pipelines_status_frame_count IS NOT NULL
        AND pipelines_status_realtime_pipeline_latency IS NOT NULL
        AND pipelines_status_start_time IS NOT NULL
        AND pipelines_status_sum_pipeline_latency IS NOT NULL
        AND pipelines_status_idelta_fps IS NOT NULL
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
        val, left_val + (right_val - left_val) * (pos - left_pos) / (right_pos - left_pos), left_val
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
once AS (
    SELECT ts, cluster_id, pipeline_id, frames, elapsed, latency, f.*
    FROM attached a JOIN filled f ON a.row_id = f.row_id
    WHERE f.node_cpu_usage + f.node_mem_usage + f.pipelines_server_cpu_usage + f.pipelines_server_mem_usage IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ts, cluster_id ORDER BY a.row_id) = 1
),
rated AS (
    SELECT *, frames - lag(frames) OVER loaded AS gained, elapsed - lag(elapsed) OVER loaded AS passed
    FROM once
    WINDOW loaded AS (PARTITION BY cluster_id ORDER BY row_id)
)
SELECT ts, cluster_id, pipeline_id,
    node_cpu_usage, node_mem_usage, pipelines_server_cpu_usage, pipelines_server_mem_usage, latency,
    CASE
        WHEN gained IS NULL OR gained = 0 THEN 0
        WHEN passed = 0 THEN sign(gained) * 'Infinity'::DOUBLE
        ELSE gained / passed
    END AS fps,
    if(fps BETWEEN 20 AND 30 AND latency BETWEEN 0.001 AND 0.2, (fps - 20) / 20 + (0.2 - latency) / 0.398, 0) AS qos
FROM rated
