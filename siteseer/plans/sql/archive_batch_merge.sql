-- The archive after offering it every batch in turn.
WITH accepted AS (
    SELECT batch_no
    FROM (SELECT batch_no, max(ts) AS newest FROM qos_history GROUP BY batch_no) b
    WHERE NOT EXISTS (SELECT 1 FROM qos_history h WHERE h.batch_no < b.batch_no AND h.ts >= b.newest)
)
SELECT ts, cluster_id, batch_no,
    node_cpu_usage, node_mem_usage, pipelines_server_cpu_usage, pipelines_server_mem_usage,
    pipelines_status_realtime_pipeline_latency, pipelines_status_idelta_fps, qos
FROM qos_history JOIN accepted USING (batch_no)
QUALIFY row_number() OVER (PARTITION BY ts, cluster_id ORDER BY batch_no) = 1
