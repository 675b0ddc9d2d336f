-- Test flows with an identical labelled flow outside the run's test, and figures with and without them.
WITH lab AS (
    SELECT flow_key, any_value(label) AS label FROM flows GROUP BY flow_key
),
ev AS (
    SELECT p.run_id, p.flow_key, coalesce(t.risk_tier, 0) AS actual,
           list_position(p.scores, list_max(p.scores)) - 1 AS predicted
    FROM (SELECT DISTINCT run_id, flow_key, scores FROM flow_predictions) p
    LEFT JOIN lab l USING (flow_key) LEFT JOIN label_tiers t ON t.label = l.label
),
vals AS (
    SELECT DISTINCT flow_key, label, destination_port,
           list_value(*COLUMNS(* EXCLUDE (flow_key, capture_file, line_no, observed_at, ingested_at, destination_port, label))) AS v
    FROM flows
),
ok AS (
    SELECT flow_key, label, list_transform(v, lambda x: x + 0.0) AS v, destination_port FROM vals
    WHERE destination_port IS NOT NULL AND len(list_filter(v, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
twins AS (
    SELECT DISTINCT e.run_id, e.flow_key
    FROM ev e JOIN ok a USING (flow_key)
    JOIN ok b ON a.v = b.v AND a.destination_port = b.destination_port AND b.label IS NOT NULL
    WHERE NOT EXISTS (SELECT 1 FROM ev h WHERE h.run_id = e.run_id AND h.flow_key = b.flow_key)
),
rated AS (
    SELECT e.*, t.flow_key IS NOT NULL AS twin FROM ev e LEFT JOIN twins t USING (run_id, flow_key)
),
sides AS (
    SELECT *, false AS unseen FROM rated UNION ALL SELECT *, true FROM rated WHERE NOT twin
),
recalls AS (
    SELECT run_id, unseen, tier,
           coalesce(count(*) FILTER (WHERE actual = tier AND predicted = tier) / nullif(count(*) FILTER (WHERE actual = tier), 0), 0) AS recall
    FROM sides CROSS JOIN (SELECT unnest(range(4)) AS tier)
    WHERE actual = tier OR predicted = tier
    GROUP BY ALL
),
macro AS (
    SELECT run_id, unseen, avg(recall) AS recall FROM recalls GROUP BY ALL
)
SELECT r.run_id, count(*) AS n_test, count(*) FILTER (WHERE twin) AS n_twins,
       avg((actual = predicted)::INT) AS accuracy,
       (SELECT recall FROM macro m WHERE m.run_id = r.run_id AND NOT unseen) AS macro_recall,
       avg((actual = predicted)::INT) FILTER (WHERE NOT twin) AS accuracy_unseen,
       (SELECT recall FROM macro m WHERE m.run_id = r.run_id AND unseen) AS macro_recall_unseen
FROM rated r GROUP BY r.run_id
