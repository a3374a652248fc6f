-- The decisions of every five-minute cycle, from raw latency samples.
WITH points AS (
    SELECT metric, cluster_id, list_sort(map_entries(label_set)) AS labels, ts,
        max(sample_value) AS sample_value
    FROM metric_samples
    WHERE isfinite(sample_value) AND metric = 'pipelines_status_realtime_pipeline_latency'
        AND label_set['pipeline_state'] = 'RUNNING' AND label_set['app'] IS NOT NULL
    GROUP BY 1, 2, 3, 4
),
reach AS (
    SELECT *, to_timestamp(((epoch_us(ts) + 29999999) // 30000000 + ahead) * 30) AS grid_ts
    FROM (SELECT *, unnest(range(10)) AS ahead FROM points)
),
levels AS (
    SELECT * FROM reach
    QUALIFY row_number() OVER (PARTITION BY metric, cluster_id, labels, grid_ts ORDER BY ts DESC) = 1
),
latencies AS (
    SELECT grid_ts + to_seconds(30 * back) AS cycle_at, map_from_entries(labels)['app'] AS app, cluster_id,
        avg(sample_value) AS latency
    FROM (SELECT *, unnest(range(11)) AS back FROM levels)
    WHERE epoch_us(cycle_at) % 300000000 = 0
    GROUP BY 1, 2, 3
),
workers AS (
    SELECT site_id, display_name, cluster_type,
        coalesce(lead(site_id) OVER ring, first_value(site_id) OVER ring) AS next_site
    FROM sites
    WHERE starts_with(description, 'Worker cluster')
    WINDOW ring AS (ORDER BY list_position, site_id)
),
decided AS (
    SELECT l.*, l.app || ' - ' || w.display_name AS service_name, w.cluster_type,
        coalesce(cluster_type = 'edge' AND latency > 0.2 OR cluster_type = 'cloud' AND latency < 0.045, false)
            AS migrate,
        CASE WHEN migrate THEN w.next_site END AS destination
    FROM latencies l JOIN workers w ON w.site_id = l.cluster_id
    WHERE EXISTS (
        SELECT 1 FROM deployed_services d
        WHERE d.site_id = w.site_id AND d.service_name = l.app || ' - ' || w.display_name
    )
)
SELECT cycle_at, app, cluster_id, latency, migrate, destination FROM decided
