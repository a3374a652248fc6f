-- Each experiment's 100 newest finished, scheduled runs of the last day.
SELECT experiment, (row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id))::INTEGER AS result_no,
    run_id, start_time, end_time
FROM tracker_runs
WHERE start_time > (SELECT max(start_time) FROM tracker_runs) - 86400000
    AND run_status = 'FINISHED' AND run_tags['trigger'] = 'schedule'
QUALIFY result_no <= 100
