-- The validation loss and the new stage of every linear model.
WITH series AS (
    SELECT *, row_number() OVER (PARTITION BY node ORDER BY ts, reading_id) - 1 AS row_no,
        count(*) OVER (PARTITION BY node) AS n
    FROM node_series
    WHERE node IS NOT NULL
        AND isfinite(prediction_time)
),
windows AS (
    SELECT *, reading_id AS origin_id,
        list(prediction_time)
            OVER (in_order ROWS BETWEEN 9 PRECEDING AND 3 FOLLOWING) AS w
    FROM series
    WINDOW in_order AS (PARTITION BY node ORDER BY row_no)
    QUALIFY len(w) = 13
),
candidates AS (
    SELECT model_id, model_name, weights, unnest([1, 2, 3]) AS step
    FROM shared_models
    WHERE model_name IN ('linear', 'nlinear')
        AND len(weights) = 33 AND len(list_filter(weights, lambda v: isfinite(v))) = 33
),
errors AS (
    SELECT model_id, list_dot_product(d, weights[11 * step - 10:11 * step - 1]) + weights[11 * step] + centre
        - w[10 + step] AS e
    FROM (
        SELECT *, if(model_name = 'nlinear', w[10], 0) AS centre, list_transform(w[1:10], lambda v: v - centre) AS d
        FROM windows, candidates
        WHERE row_no + 1 >= floor(0.7::DOUBLE * n) AND row_no + 3 < n - floor(0.2::DOUBLE * n)
    )
),
losses AS (
    SELECT model_id, avg(abs(e)) / 2 + avg(e * e) / 2 AS loss FROM errors GROUP BY model_id
)
SELECT model_name, version_no, loss, CASE
    WHEN count(loss) OVER (PARTITION BY model_name) = 0 THEN stage
    WHEN row_number() OVER (PARTITION BY model_name ORDER BY loss NULLS LAST, version_no DESC) = 1 THEN 'Production'
    WHEN stage = 'Production' THEN 'Archived'
    ELSE stage
END AS new_stage
FROM shared_models LEFT JOIN losses USING (model_id)
WHERE model_name IN ('linear', 'nlinear')
