-- Tier name, action and description per distinct flow by its labelled tier.
WITH dist AS (
    SELECT * EXCLUDE (_r) FROM (
        SELECT *, row_number() OVER (PARTITION BY flow_key ORDER BY capture_file, line_no) AS _r
        FROM flows) WHERE _r = 1
)
SELECT d.flow_key, t.risk_tier, p.risk_label, p.action, p.description
FROM dist d
CROSS JOIN LATERAL (SELECT coalesce((SELECT risk_tier FROM label_tiers lt WHERE lt.label = d.label), 0) AS risk_tier) t
LEFT JOIN response_policy p ON p.risk_tier = t.risk_tier
