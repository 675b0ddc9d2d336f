-- Per tier: N / (K · n) over the clean flows.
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
),
c AS (SELECT risk_tier, count(*) AS n FROM tiered GROUP BY risk_tier)
SELECT CAST(risk_tier AS INTEGER) AS risk_tier, CAST(n AS BIGINT) AS n,
       (SELECT sum(n) FROM c) / ((SELECT count(*) FROM c) * n) AS weight
FROM c
