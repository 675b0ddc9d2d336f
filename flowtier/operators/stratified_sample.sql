-- Exact 20% per label, drawn in SHA-256('sample:42:<key>') order.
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
sample AS (SELECT flow_key, label FROM ranked WHERE rn <= round_even(0.2 * n, 0))
SELECT * FROM sample
