-- The run that the results of every export belong to.
SELECT app, run_at, count(run_id) OVER (PARTITION BY app, run_at) AS candidates, run_id, end_time
FROM (SELECT DISTINCT app, run_at FROM telemetry) LEFT JOIN tracker_runs
    ON experiment = app AND run_name = 'operations'
    AND start_time * 1000 > epoch_us(run_at) - 300000000 AND start_time * 1000 <= epoch_us(run_at)
QUALIFY row_number() OVER (PARTITION BY app, run_at ORDER BY end_time DESC NULLS LAST, run_id) = 1
