-- The model that each policy picks for every cluster with history.
WITH wanted AS (
    SELECT cluster_id, unnest(['pinned', 'production', 'latest']) AS policy
    FROM (SELECT DISTINCT cluster_id FROM qos_history)
)
SELECT w.cluster_id, policy, model_id, version_no, coalesce(
    len(weights) = 61 AND len(list_filter(weights, lambda v: isfinite(v))) = 61
    AND len(scale_min) = 7 AND len(list_filter(scale_min, lambda v: isfinite(v))) = 7
    AND len(scale_max) = 7 AND len(list_filter(scale_max, lambda v: isfinite(v))) = 7, false
) AS usable
FROM wanted w LEFT JOIN cluster_models m ON m.cluster_id = w.cluster_id
    AND CASE policy WHEN 'pinned' THEN version_no = 2 WHEN 'production' THEN stage = 'Production' ELSE true END
QUALIFY row_number() OVER (PARTITION BY w.cluster_id, policy ORDER BY version_no DESC, model_id DESC) = 1
