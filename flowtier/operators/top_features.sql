-- The 15 most important features per run (ties ordered by name).
WITH s AS (SELECT DISTINCT run_id, feature, importance FROM feature_scores),
r AS (SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, feature) AS INTEGER) AS rank,
             feature, importance FROM s)
SELECT * FROM r WHERE rank <= 15
