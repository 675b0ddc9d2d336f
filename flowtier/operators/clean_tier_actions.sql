-- Clean flows per labelled tier with the tier's name and action.
WITH dist AS (
    SELECT * EXCLUDE (_r) FROM (
        SELECT *, row_number() OVER (PARTITION BY flow_key ORDER BY capture_file, line_no) AS _r
        FROM flows) WHERE _r = 1
),
clean AS (
    SELECT * FROM dist
    WHERE isfinite(COLUMNS(* EXCLUDE (flow_key, capture_file, line_no, observed_at, ingested_at, destination_port, label))) AND destination_port IS NOT NULL
),
tiered AS (
    SELECT c.*, coalesce(lt.risk_tier, 0) AS risk_tier
    FROM clean c LEFT JOIN label_tiers lt ON lt.label = c.label
)
SELECT t.risk_tier, p.risk_label, p.action, CAST(count(*) AS BIGINT) AS n
FROM tiered t LEFT JOIN response_policy p USING (risk_tier)
GROUP BY t.risk_tier, p.risk_label, p.action ORDER BY t.risk_tier
