-- Distinct flows with every infinite or NaN measurement turned into null.
WITH dist AS (
    SELECT * EXCLUDE (_r) FROM (
        SELECT *, row_number() OVER (PARTITION BY flow_key ORDER BY capture_file, line_no) AS _r
        FROM flows) WHERE _r = 1
)
SELECT flow_key,
       list_transform(list_value(*COLUMNS(* EXCLUDE (flow_key, capture_file, line_no, observed_at, ingested_at, destination_port, label))), lambda x: CASE WHEN isfinite(x) THEN x END) AS measurements,
       destination_port, label
FROM dist
