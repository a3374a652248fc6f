-- The latencies per run and cluster.
WITH slots AS (
    SELECT *, param_key[9:] AS slot, params[param_key] AS cluster_id
    FROM (SELECT *, unnest(map_keys(params)) AS param_key FROM tracker_runs)
    WHERE regexp_full_match(param_key, 'cluster_[0-9]+')
)
SELECT run_id, slot, experiment, cluster_id,
    if(isfinite(metrics['qos_' || slot]), metrics['qos_' || slot], NULL) AS latency,
    if(isfinite(metrics['avg_qos_' || slot]), metrics['avg_qos_' || slot], NULL) AS avg_latency,
    if(isfinite(metrics['max_qos_' || slot]), metrics['max_qos_' || slot], NULL) AS max_latency
FROM slots
