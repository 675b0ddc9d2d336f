-- Per run and confidence, the isolations with at least that confidence and how many are wrong.
WITH pred AS (
    SELECT DISTINCT run_id, flow_key, scores FROM flow_predictions
),
kind AS (
    SELECT p.*, m.score_kind, list_max(p.scores) AS top,
           list_position(p.scores, list_max(p.scores)) - 1 AS predicted
    FROM pred p LEFT JOIN model_runs m USING (run_id)
),
ev AS (
    SELECT k.run_id, k.predicted, coalesce(t.risk_tier, 0) AS actual,
           round_even(CASE WHEN score_kind = 'logit'
                           THEN 1 / list_sum(list_transform(scores, lambda s: exp(s - top))) ELSE top END, 4) AS confidence
    FROM kind k
    LEFT JOIN (SELECT flow_key, any_value(label) AS label FROM flows GROUP BY flow_key) f USING (flow_key)
    LEFT JOIN label_tiers t ON t.label = f.label
),
levels AS (
    SELECT DISTINCT run_id, confidence FROM ev WHERE predicted = 3
)
SELECT l.run_id, CAST(l.confidence AS DECIMAL(5, 4)) AS min_confidence,
       count(*) FILTER (WHERE predicted = 3 AND e.confidence >= l.confidence) AS isolated,
       count(*) FILTER (WHERE predicted = 3 AND e.confidence >= l.confidence AND actual <> 3) AS wrong,
       coalesce(count(*) FILTER (WHERE predicted = 3 AND e.confidence >= l.confidence AND actual = 3)
                / nullif(count(*) FILTER (WHERE actual = 3), 0), 0.0) AS caught_share
FROM levels l JOIN ev e USING (run_id)
GROUP BY ALL
