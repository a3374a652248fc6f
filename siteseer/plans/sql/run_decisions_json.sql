-- One JSON object of outcomes per reactive run.
WITH slots AS (
    SELECT *, param_key[9:] AS slot, params[param_key] AS cluster_id
    FROM (SELECT *, unnest(map_keys(params)) AS param_key FROM tracker_runs)
    WHERE regexp_full_match(param_key, 'cluster_[0-9]+')
),
latencies AS (
    SELECT run_id, experiment AS app, cluster_id, metrics['qos_' || slot] AS latency FROM slots WHERE isfinite(latency)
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
),
outcomes AS (
    SELECT run_id, service_name, if(bool_or(migrate), 'migrate', 'stay') AS outcome FROM decided GROUP BY 1, 2
)
SELECT run_id, count(service_name)::INTEGER AS services, '{' || coalesce(
    string_agg(to_json(service_name)::VARCHAR || ':"' || outcome || '"', ',' ORDER BY service_name), ''
) || '}' AS decisions
FROM tracker_runs LEFT JOIN outcomes USING (run_id)
WHERE map_contains(params, 'max_cluster')
GROUP BY run_id
