-- Running share of importance over each run's top 50 features.
WITH s AS (SELECT DISTINCT run_id, feature, importance FROM feature_scores),
sh AS (
    SELECT run_id, feature,
           CASE WHEN sum(importance) OVER (PARTITION BY run_id) = 0 THEN 0.0
                ELSE importance / sum(importance) OVER (PARTITION BY run_id) END AS share
    FROM s
),
r AS (
    SELECT run_id, CAST(row_number() OVER w AS INTEGER) AS rank, feature, share,
           sum(share) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
    FROM sh WINDOW w AS (PARTITION BY run_id ORDER BY share DESC, feature)
)
SELECT * FROM r WHERE rank <= 50
