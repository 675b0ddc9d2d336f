-- For each two runs, the flows both scored by the pair of predicted tiers.
WITH lab AS (
    SELECT flow_key, any_value(label) AS label FROM flows GROUP BY flow_key
),
ev AS (
    SELECT p.run_id, p.flow_key, coalesce(t.risk_tier, 0) AS actual,
           list_position(p.scores, list_max(p.scores)) - 1 AS predicted
    FROM (SELECT DISTINCT run_id, flow_key, scores FROM flow_predictions) p
    LEFT JOIN lab l USING (flow_key) LEFT JOIN label_tiers t ON t.label = l.label
)
SELECT a.run_id AS run_a, b.run_id AS run_b, a.predicted AS tier_a, b.predicted AS tier_b,
       any_value(pa.action) AS action_a, any_value(pb.action) AS action_b, count(*) AS n,
       count(*) FILTER (WHERE a.actual = a.predicted) AS n_a_right,
       count(*) FILTER (WHERE a.actual = b.predicted) AS n_b_right
FROM ev a JOIN ev b ON a.flow_key = b.flow_key AND a.run_id < b.run_id
LEFT JOIN response_policy pa ON pa.risk_tier = a.predicted
LEFT JOIN response_policy pb ON pb.risk_tier = b.predicted
GROUP BY a.run_id, b.run_id, a.predicted, b.predicted
