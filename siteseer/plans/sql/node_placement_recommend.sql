-- The recommended host at every five-minute check.
WITH scores AS (
    SELECT run_id, metric_key[5:]::BIGINT AS node_index, metrics[metric_key] AS score
    FROM (SELECT *, unnest(map_keys(metrics)) AS metric_key FROM tracker_runs WHERE experiment = 'predictor')
    WHERE regexp_full_match(metric_key, 'qos_(0|[1-9][0-9]{0,8})') AND isfinite(score)
),
checks AS (
    SELECT to_timestamp((start_time + 299999) // 300000 * 300) AS check_at, run_id, score, node_index
    FROM tracker_runs LEFT JOIN scores USING (run_id)
    WHERE experiment = 'predictor'
    QUALIFY row_number() OVER (PARTITION BY check_at ORDER BY start_time DESC, run_id, score DESC, node_index) = 1
)
SELECT check_at, run_id, score AS max_score, node_index AS best_index, coalesce(score > 25, false) AS recommend,
    if(recommend, hostname, NULL) AS hostname
FROM checks LEFT JOIN node_hosts USING (node_index)
