-- The decisions for each experiment's newest run, if it is complete and unhandled.
WITH newest AS (
    SELECT * FROM tracker_runs
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id) = 1
),
slots AS (
    SELECT *, param_key[9:] AS slot, params[param_key] AS cluster_id
    FROM (SELECT *, unnest(map_keys(params)) AS param_key FROM newest)
    WHERE regexp_full_match(param_key, 'cluster_[0-9]+')
),
latencies AS (
    SELECT run_id, slot, experiment AS app, cluster_id, CASE
        WHEN map_contains(params, 'max_cluster') THEN metrics['qos_' || slot]
        WHEN params['last_stage_completed'] = 'qos-upload' THEN metrics['avg_qos_' || slot]
    END AS latency
    FROM slots
    WHERE NOT map_contains(params, 'analysed') AND isfinite(latency)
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
SELECT run_id, slot, app, cluster_id, latency, migrate, destination FROM decided
