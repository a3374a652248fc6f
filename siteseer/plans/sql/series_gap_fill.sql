-- Every node's readings with the gaps in each channel filled.
WITH readings AS (
    SELECT reading_id, node, ts,
        if(isfinite(cpu_usage), cpu_usage, NULL) AS cpu_usage,
        if(isfinite(mem_usage), mem_usage, NULL) AS mem_usage,
        if(isfinite(net_rate), net_rate, NULL) AS net_rate,
        if(isfinite(request_rate), request_rate, NULL) AS request_rate,
        if(isfinite(prediction_time), prediction_time, NULL) AS prediction_time
    FROM node_series
    WHERE node IS NOT NULL
),
cells AS (
    SELECT *
    FROM (
        SELECT reading_id, node,
            row_number() OVER (PARTITION BY node ORDER BY ts, reading_id) AS pos,
            cpu_usage, mem_usage, net_rate, request_rate, prediction_time
        FROM readings
    ) UNPIVOT INCLUDE NULLS (val FOR col IN (
        cpu_usage, mem_usage, net_rate, request_rate, prediction_time
    ))
),
neighbours AS (
    SELECT *,
        last_value(val IGNORE NULLS) OVER upto AS left_val, max(if(val IS NULL, NULL, pos)) OVER upto AS left_pos,
        last_value(val IGNORE NULLS) OVER down AS right_val, min(if(val IS NULL, NULL, pos)) OVER down AS right_pos
    FROM cells
    WINDOW upto AS (PARTITION BY node, col ORDER BY pos),
        down AS (PARTITION BY node, col ORDER BY pos DESC)
),
filled_cells AS (
    SELECT reading_id, col, val IS NULL AS was_null, coalesce(
        val, left_val + (right_val - left_val) * (pos - left_pos) / (right_pos - left_pos), left_val, right_val
    ) AS filled
    FROM neighbours
),
filled AS (
    SELECT reading_id, count(*) FILTER (was_null AND filled IS NOT NULL) AS filled_cells,
        max(filled) FILTER (col = 'cpu_usage') AS cpu_usage,
        max(filled) FILTER (col = 'mem_usage') AS mem_usage,
        max(filled) FILTER (col = 'net_rate') AS net_rate,
        max(filled) FILTER (col = 'request_rate') AS request_rate,
        max(filled) FILTER (col = 'prediction_time') AS prediction_time
    FROM filled_cells
    GROUP BY reading_id
)
SELECT reading_id, node, ts, f.cpu_usage, f.mem_usage, f.net_rate, f.request_rate, f.prediction_time,
    filled_cells::INTEGER AS filled_cells
FROM readings JOIN filled f USING (reading_id)
