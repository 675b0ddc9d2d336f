-- Exact-label tier lookup per distinct flow, flagging unlisted labels.
WITH dist AS (
    SELECT * EXCLUDE (_r) FROM (
        SELECT *, row_number() OVER (PARTITION BY flow_key ORDER BY capture_file, line_no) AS _r
        FROM flows) WHERE _r = 1
)
SELECT d.flow_key, d.label, coalesce(lt.risk_tier, 0) AS risk_tier, lt.label IS NOT NULL AS label_mapped
FROM dist d LEFT JOIN label_tiers lt ON lt.label = d.label
