-- Per run: feature_scores rows, epoch_history rows (0 without history) and a found summary.
SELECT r.run_id,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM feature_scores) f WHERE f.run_id = r.run_id) AS BIGINT) AS n_importance,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM epoch_history) h WHERE h.run_id = r.run_id) AS BIGINT) AS n_history,
       true AS summary_found
FROM model_runs r
