-- Every reading's node in a code learnt from the earliest readings.
WITH flagged AS (
    SELECT *, row_number() OVER (ORDER BY ts, reading_id) <= floor(0.7::DOUBLE * count(*) OVER ()) AS is_training
    FROM node_series
),
vocabulary AS (
    SELECT node, row_number() OVER (ORDER BY node) - 1 AS hot_slot, 'node_' || node AS hot_column
    FROM (SELECT DISTINCT node FROM flagged WHERE is_training AND node IS NOT NULL)
)
SELECT reading_id, is_training, (SELECT count(*) FROM vocabulary) AS width, hot_slot, hot_column
FROM flagged LEFT JOIN vocabulary USING (node)
