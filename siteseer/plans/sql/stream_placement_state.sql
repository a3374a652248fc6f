-- Each application's way along the ring of sites.
WITH RECURSIVE means AS (
    SELECT to_timestamp(epoch_us(ts) // 300000000 * 300) AS window_start, app, cluster_id,
        avg(pipelines_status_realtime_pipeline_latency) AS avg_latency
    FROM telemetry
    WHERE isfinite(pipelines_status_realtime_pipeline_latency)
    GROUP BY 1, 2, 3
),
workers AS (
    SELECT site_id, display_name, cluster_type,
        coalesce(lead(site_id) OVER ring, first_value(site_id) OVER ring) AS next_site
    FROM sites
    WHERE starts_with(description, 'Worker cluster')
    WINDOW ring AS (ORDER BY list_position, site_id)
),
options AS (
    SELECT app, window_start, cluster_id, avg_latency AS latency,
        coalesce(cluster_type = 'edge' AND latency > 0.2 OR cluster_type = 'cloud' AND latency < 0.045, false)
            AS migrate,
        if(migrate, next_site, NULL) AS destination,
        dense_rank() OVER (PARTITION BY app ORDER BY window_start) AS window_no
    FROM means JOIN workers ON site_id = cluster_id
),
positions AS (
    SELECT app, 1::BIGINT AS window_no, min(cluster_id) FILTER (options.window_no = 1) AS cluster_id,
        max(options.window_no) AS last_no
    FROM options
    GROUP BY app
    UNION ALL
    SELECT p.app, p.window_no + 1, coalesce(o.destination, p.cluster_id), p.last_no
    FROM positions p LEFT JOIN options o USING (app, window_no, cluster_id)
    WHERE p.window_no < p.last_no
)
SELECT app, window_start, cluster_id, latency, migrate, destination
FROM positions JOIN options USING (app, window_no, cluster_id)
