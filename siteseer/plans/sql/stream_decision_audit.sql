-- The sensor's verdict on each reactive run.
SELECT run_id, 'sensor' AS message_type, 'watch_qos' AS function_name, [experiment] AS nodes, CASE
    WHEN map_contains(params, 'analysed') THEN 'already analysed'
    WHEN coalesce(params['max_cluster'], 'None') = 'None' OR NOT coalesce(isfinite(metrics['max_qos']), false)
        OR metrics['max_qos'] < 0 THEN 'no values'
    WHEN metrics['max_qos'] > 0.1 THEN 'migrate'
    ELSE 'below SLA'
END AS message_value
FROM tracker_runs
WHERE map_contains(params, 'max_cluster')
