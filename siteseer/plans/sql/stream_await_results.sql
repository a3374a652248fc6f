-- The forecasts that arrived within 60 seconds of each operations run.
SELECT r.run_id, if(count(step) > 0, 'ready', 'timed out') AS outcome, count(DISTINCT step) AS steps_received,
    min(epoch_us(logged_at) - start_time * 1000) // 1000 AS wait_ms
FROM tracker_runs r LEFT JOIN forecast_log f
    ON f.run_id = r.run_id AND epoch_us(logged_at) - start_time * 1000 BETWEEN 0 AND 60000000
WHERE run_name = 'operations'
GROUP BY r.run_id
