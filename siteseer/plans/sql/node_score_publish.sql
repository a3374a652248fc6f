-- Each prediction run's best node and the spread of its scores.
WITH scores AS (
    SELECT run_id, metric_key[5:]::BIGINT AS node_index, metrics[metric_key] AS score
    FROM (SELECT *, unnest(map_keys(metrics)) AS metric_key FROM tracker_runs WHERE experiment = 'predictor')
    WHERE regexp_full_match(metric_key, 'qos_(0|[1-9][0-9]{0,8})') AND isfinite(score)
)
SELECT run_id, count(*)::INTEGER AS node_count, max(score) AS max_score,
    first(node_index ORDER BY score DESC, node_index) AS best_index,
    stddev_samp(score) AS std_sample, stddev_pop(score) AS std_population
FROM scores
GROUP BY run_id
