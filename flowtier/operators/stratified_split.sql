-- Sampled flows split by tier: ceil(0.2·S) test rows shared by largest remainder.
WITH dist AS (
    SELECT * EXCLUDE (_r) FROM (
        SELECT *, row_number() OVER (PARTITION BY flow_key ORDER BY capture_file, line_no) AS _r
        FROM flows) WHERE _r = 1
),
clean AS (
    SELECT * FROM dist
    WHERE isfinite(COLUMNS(* EXCLUDE (flow_key, capture_file, line_no, observed_at, ingested_at, destination_port, label))) AND destination_port IS NOT NULL
),
ranked AS (
    SELECT flow_key, label,
           row_number() OVER (PARTITION BY label ORDER BY sha256('sample:42:' || flow_key), flow_key) AS rn,
           count(*) OVER (PARTITION BY label) AS n
    FROM clean WHERE label IS NOT NULL
),
sample AS (SELECT flow_key, label FROM ranked WHERE rn <= round_even(0.2 * n, 0)),
st AS (
    SELECT s.flow_key, coalesce(lt.risk_tier, 0) AS risk_tier
    FROM sample s LEFT JOIN label_tiers lt ON lt.label = s.label
),
c AS (SELECT risk_tier, count(*) AS n FROM st GROUP BY risk_tier),
t AS (SELECT CAST(ceil(sum(n) * 0.2) AS BIGINT) AS T, sum(n) AS S FROM c),
q0 AS (
    SELECT c.risk_tier, (t.T * c.n) // t.S AS base, (t.T * c.n) % t.S AS rem, t.T FROM c, t
),
q1 AS (
    SELECT risk_tier, base,
           row_number() OVER (ORDER BY rem DESC, risk_tier) AS r,
           T - sum(base) OVER () AS lft
    FROM q0
),
quota AS (SELECT risk_tier, base + CASE WHEN r <= lft THEN 1 ELSE 0 END AS quota FROM q1),
split_rank AS (
    SELECT st.*, row_number() OVER (PARTITION BY risk_tier ORDER BY sha256('split:42:' || flow_key), flow_key) AS rn
    FROM st
)
SELECT r.flow_key, CAST(r.risk_tier AS INTEGER) AS risk_tier,
       CASE WHEN r.rn <= q.quota THEN 'test' ELSE 'train' END AS split
FROM split_rank r JOIN quota q USING (risk_tier)
