-- The last ten steps of every forecast, stamped from its start.
WITH kept AS (
    SELECT *, min(target_epoch) OVER (PARTITION BY run_id) AS first_epoch
    FROM (SELECT DISTINCT * FROM forecast_log)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY step DESC) <= 10
)
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY step))::INTEGER AS output_no, step,
    first_epoch + 30 * (output_no - 1) AS stamped_epoch, target_epoch, cluster_id, predicted_latency
FROM kept
