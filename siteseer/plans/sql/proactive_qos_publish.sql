-- The entries of all runs after merging in their forecasts.
WITH forecasts AS (
    SELECT DISTINCT * FROM forecast_log WHERE isfinite(predicted_latency)
),
summary AS (
    SELECT run_id, coalesce(cluster_id, 'no_cluster') AS cluster_name, avg(predicted_latency) AS mean,
        max(predicted_latency) AS peak, row_number() OVER (PARTITION BY run_id ORDER BY cluster_name) - 1 AS i
    FROM forecasts
    WHERE run_id IN (SELECT run_id FROM tracker_runs)
    GROUP BY run_id, cluster_name
),
entries AS (
    SELECT run_id, 'metric' AS entry_kind, unnest(map_keys(metrics)) AS entry_key,
        unnest(map_values(metrics)) AS metric_value, NULL::VARCHAR AS param_value, false AS is_new
    FROM tracker_runs
    UNION ALL
    SELECT run_id, 'param', unnest(map_keys(params)), NULL, unnest(map_values(params)), false FROM tracker_runs
    UNION ALL SELECT run_id, 'metric', 'avg_qos_' || i, mean, NULL, true FROM summary
    UNION ALL SELECT run_id, 'metric', 'max_qos_' || i, peak, NULL, true FROM summary
    UNION ALL SELECT run_id, 'param', 'cluster_' || i, NULL, cluster_name, true FROM summary
    UNION ALL SELECT run_id, 'param', 'last_stage_completed', NULL, 'qos-upload', true FROM summary
)
SELECT * EXCLUDE (is_new) FROM entries
QUALIFY row_number() OVER (PARTITION BY run_id, entry_kind, entry_key ORDER BY is_new DESC) = 1
