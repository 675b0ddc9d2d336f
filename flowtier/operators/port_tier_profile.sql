-- Clean flows per port digest and tier, and the digest's share of all clean flows.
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
SELECT substr(sha256(CAST(destination_port AS VARCHAR)), 1, 16) AS destination_port_hash,
       CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE risk_tier = 0) AS BIGINT) AS n_tier0,
       CAST(count(*) FILTER (WHERE risk_tier = 1) AS BIGINT) AS n_tier1,
       CAST(count(*) FILTER (WHERE risk_tier = 2) AS BIGINT) AS n_tier2,
       CAST(count(*) FILTER (WHERE risk_tier = 3) AS BIGINT) AS n_tier3,
       count(*) / (SELECT count(*) FROM tiered) AS share
FROM tiered GROUP BY 1
