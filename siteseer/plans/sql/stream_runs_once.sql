-- Every forecast step once.
SELECT DISTINCT run_id, step, app, logged_at, cluster_id, predicted_latency FROM forecast_log
