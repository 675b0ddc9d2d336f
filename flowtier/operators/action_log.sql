-- The latest run's response log in (scored_at, flow_key) order.
WITH pred AS (
    SELECT * EXCLUDE (_r) FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, flow_key) AS _r FROM flow_predictions)
    WHERE _r = 1
),
lab AS (
    SELECT flow_key, any_value(label) AS label FROM flows GROUP BY flow_key
),
ev AS (
    SELECT p.run_id, p.flow_key, p.scores, p.scored_at, l.label,
           coalesce(lt.risk_tier, 0) AS actual,
           CAST(list_position(p.scores, list_max(p.scores)) - 1 AS INTEGER) AS predicted
    FROM pred p LEFT JOIN lab l USING (flow_key)
    LEFT JOIN label_tiers lt ON lt.label = l.label
),
cm AS (
    SELECT r.run_id, a.t AS actual, b.t AS predicted,
           CAST(coalesce(c.n, 0) AS BIGINT) AS n
    FROM (SELECT DISTINCT run_id FROM ev) r
    CROSS JOIN (SELECT unnest(range(4))::INTEGER AS t) a
    CROSS JOIN (SELECT unnest(range(4))::INTEGER AS t) b
    LEFT JOIN (SELECT run_id, actual, predicted, count(*) AS n FROM ev GROUP BY ALL) c
      ON c.run_id = r.run_id AND c.actual = a.t AND c.predicted = b.t
),
ts AS (
    SELECT run_id, t AS risk_tier, support, pred_n, correct,
           CASE WHEN pred_n = 0 THEN 0.0 ELSE correct / pred_n END AS precision,
           CASE WHEN support = 0 THEN 0.0 ELSE correct / support END AS recall
    FROM (
        SELECT run_id, actual AS t,
               sum(n) AS support,
               sum(CASE WHEN actual = predicted THEN n ELSE 0 END) AS correct,
               (SELECT sum(n) FROM cm c2 WHERE c2.run_id = cm.run_id AND c2.predicted = cm.actual) AS pred_n
        FROM cm GROUP BY run_id, actual)
),
ts2 AS (
    SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                   ELSE 2 * precision * recall / (precision + recall) END AS f1
    FROM ts
),
om AS (
    SELECT run_id,
           sum(correct) / sum(support) AS accuracy,
           avg(precision) FILTER (WHERE support > 0 OR pred_n > 0) AS macro_precision,
           avg(recall) FILTER (WHERE support > 0 OR pred_n > 0) AS macro_recall,
           avg(f1) FILTER (WHERE support > 0 OR pred_n > 0) AS macro_f1,
           sum(precision * support) / sum(support) AS weighted_precision,
           sum(recall * support) / sum(support) AS weighted_recall,
           sum(f1 * support) / sum(support) AS weighted_f1
    FROM ts2 GROUP BY run_id
),
run AS (SELECT run_id FROM model_runs ORDER BY trained_at DESC, run_id LIMIT 1),
pr AS (
    SELECT p.flow_key, p.scored_at, p.scores, CASE WHEN r.score_kind = 'logit'
            THEN list_transform(p.scores, lambda x: exp(x - list_max(p.scores)) /
                 list_sum(list_transform(p.scores, lambda y: exp(y - list_max(p.scores)))))
            ELSE p.scores END AS probability
    FROM pred p JOIN run USING (run_id) LEFT JOIN model_runs r USING (run_id)
),
log AS (
    SELECT CAST(row_number() OVER (ORDER BY scored_at, flow_key) - 1 AS BIGINT) AS ordinal, flow_key,
           CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) AS risk_tier,
           round_even(list_max(probability), 4) AS confidence
    FROM pr
),
full_log AS (
    SELECT l.ordinal, l.flow_key, substr(sha256('session_' || l.ordinal), 1, 16) AS flow_id,
           l.risk_tier, p.risk_label, p.action, p.description, l.confidence
    FROM log l LEFT JOIN response_policy p USING (risk_tier)
)
SELECT * FROM full_log
