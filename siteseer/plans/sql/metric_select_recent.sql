-- The status samples of running streams from the last 24 hours.
SELECT ts, metric, cluster_id, label_set['app'] AS app, label_set['pipeline_id'] AS pipeline_id, sample_value
FROM metric_samples
WHERE starts_with(metric, 'pipelines_status_') AND label_set['pipeline_state'] = 'RUNNING'
    AND ts >= (SELECT max(ts) FROM metric_samples) - INTERVAL 24 HOURS
