-- Each run's importances rescaled to sum to one.
WITH s AS (SELECT DISTINCT run_id, feature, importance FROM feature_scores)
SELECT run_id, feature,
       CASE WHEN sum(importance) OVER (PARTITION BY run_id) = 0 THEN 0.0
            ELSE importance / sum(importance) OVER (PARTITION BY run_id) END AS share
FROM s
