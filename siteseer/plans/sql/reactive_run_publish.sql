-- The entries of all runs after each export's cluster latencies are merged into the run that it belongs to.
WITH matched AS (
    SELECT app, run_at, run_id
    FROM (SELECT DISTINCT app, run_at FROM telemetry) JOIN tracker_runs
        ON experiment = app AND run_name = 'operations'
        AND start_time * 1000 > epoch_us(run_at) - 300000000 AND start_time * 1000 <= epoch_us(run_at)
    QUALIFY row_number() OVER (PARTITION BY app, run_at ORDER BY end_time DESC NULLS LAST, run_id) = 1
),
publishing AS (SELECT run_id, app, max(run_at) AS run_at FROM matched GROUP BY 1, 2),
means AS (
    SELECT run_id, coalesce(cluster_id, 'no_cluster') AS cluster,
        avg(pipelines_status_realtime_pipeline_latency) AS latency
    FROM telemetry JOIN publishing USING (app, run_at)
    WHERE isfinite(pipelines_status_realtime_pipeline_latency)
    GROUP BY 1, 2
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY cluster) - 1 AS i FROM means),
worst AS (
    FROM publishing LEFT JOIN (
        FROM numbered WHERE latency > 0 QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY latency DESC, i) = 1
    ) USING (run_id)
),
published (run_id, entry_kind, entry_key, metric_value, param_value) AS (
    SELECT run_id, 'metric', 'qos_' || i, latency, NULL FROM numbered
    UNION ALL SELECT run_id, 'param', 'cluster_' || i, NULL, cluster FROM numbered
    UNION ALL SELECT run_id, 'metric', 'max_qos', coalesce(latency, 0), NULL FROM worst
    UNION ALL SELECT run_id, 'metric', 'max_idx', coalesce(i, -1), NULL FROM worst
    UNION ALL SELECT run_id, 'param', 'max_cluster', NULL, coalesce(cluster, 'None') FROM worst
),
earlier (run_id, entry_kind, entry_key, metric_value, param_value) AS (
    SELECT run_id, 'metric', unnest(map_keys(metrics)), unnest(map_values(metrics)), NULL FROM tracker_runs
    UNION ALL SELECT run_id, 'param', unnest(map_keys(params)), NULL, unnest(map_values(params)) FROM tracker_runs
)
FROM published
UNION ALL
FROM earlier ANTI JOIN published USING (run_id, entry_kind, entry_key)
