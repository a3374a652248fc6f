-- The decision for every export, from the smoothed latency of its timeline.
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
means AS (
    SELECT app, run_at, cluster_id, ts, avg(avg_fps) AS avg_fps, avg(avg_latency) AS avg_latency,
        avg(latency) AS latency,
        avg(node_cpu_usage) AS node_cpu_usage,
        avg(node_mem_usage) AS node_mem_usage,
        avg(pipelines_server_cpu_usage) AS pipelines_server_cpu_usage,
        avg(pipelines_server_mem_usage) AS pipelines_server_mem_usage
    FROM attached
    GROUP BY app, run_at, cluster_id, ts
),
accepted AS (
    SELECT * FROM means
    WINDOW c AS (PARTITION BY app, run_at, cluster_id)
    QUALIFY count(*) OVER c >= 10 AND epoch(max(ts) OVER c) - epoch(min(ts) OVER c) >= 270
        AND bool_and(avg_fps + avg_latency + latency IS NOT NULL) OVER c
        AND count(node_cpu_usage) OVER c > 0
        AND count(node_mem_usage) OVER c > 0
        AND count(pipelines_server_cpu_usage) OVER c > 0
        AND count(pipelines_server_mem_usage) OVER c > 0
),
timeline AS (
    SELECT app, run_at, ts, max(cluster_id) AS cluster_id, arg_max(latency, cluster_id) AS latency
    FROM accepted
    GROUP BY app, run_at, ts
    QUALIFY row_number() OVER (PARTITION BY app, run_at ORDER BY ts DESC) <= 10
),
latencies AS (
    SELECT app, run_at, arg_max(cluster_id, ts) AS cluster_id,
        list_reduce(list(latency ORDER BY ts), lambda smoothed, x: (smoothed + x) / 2) AS latency
    FROM timeline
    GROUP BY app, run_at
),
workers AS (
    SELECT site_id, display_name, cluster_type,
        coalesce(lead(site_id) OVER ring, first_value(site_id) OVER ring) AS next_site
    FROM sites
    WHERE starts_with(description, 'Worker cluster')
    WINDOW ring AS (ORDER BY list_position, site_id)
),
decided AS (
    SELECT l.*, l.app || ' - ' || w.display_name AS service_name, w.cluster_type,
        coalesce(cluster_type = 'edge' AND latency > 0.2 OR cluster_type = 'cloud' AND latency < 0.045, false)
            AS migrate,
        CASE WHEN migrate THEN w.next_site END AS destination
    FROM latencies l JOIN workers w ON w.site_id = l.cluster_id
    WHERE EXISTS (
        SELECT 1 FROM deployed_services d
        WHERE d.site_id = w.site_id AND d.service_name = l.app || ' - ' || w.display_name
    )
)
SELECT app, run_at, cluster_id, latency, migrate, destination FROM decided
