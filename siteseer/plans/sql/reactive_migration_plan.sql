-- The decision for every running service of every export, from observed latency.
WITH latencies AS (
    SELECT app, run_at, coalesce(cluster_id, 'no_cluster') AS cluster_id,
        avg(pipelines_status_realtime_pipeline_latency) AS latency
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
SELECT app, run_at, cluster_id, service_name, cluster_type, latency, migrate, destination FROM decided
