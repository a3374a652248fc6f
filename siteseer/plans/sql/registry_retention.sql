-- Whether each commit and model version may expire, and why.
WITH clock AS (
    SELECT greatest((SELECT max(created_at) FROM cluster_models), (SELECT max(committed_at) FROM output_commits)) AS now
),
outputs AS (
    SELECT c.*,
        if(committed_at IS NULL, NULL, min(committed_at) FILTER (write_mode = 'replace') OVER (
            PARTITION BY output_name ORDER BY committed_at, commit_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
        )) AS superseded_at,
        CASE
            WHEN committed_at IS NULL THEN 'unfinished'
            WHEN superseded_at IS NULL THEN 'current'
            WHEN superseded_at >= now - INTERVAL 24 HOURS THEN 'recent'
            ELSE 'expired'
        END AS reason
    FROM output_commits c, clock
),
versions AS (
    SELECT model_id, cluster_id,
        CASE
            WHEN stage IN ('Production', 'Staging') THEN 'staged'
            WHEN version_no = max(version_no) OVER (PARTITION BY cluster_id) THEN 'latest'
            WHEN EXISTS (
                FROM outputs o WHERE o.cluster_id = m.cluster_id AND o.version_no = m.version_no AND o.reason <> 'expired'
            ) THEN 'in use'
            WHEN created_at >= now - INTERVAL 240 HOURS THEN 'recent'
            ELSE 'expired'
        END AS reason
    FROM cluster_models m, clock
)
SELECT 'output' AS item_kind, commit_id AS item_id, output_name AS item_name, superseded_at, reason,
    reason = 'expired' AS may_expire
FROM outputs
UNION ALL
SELECT 'model', model_id, cluster_id, NULL, reason, reason = 'expired' FROM versions
