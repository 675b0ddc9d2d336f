-- Raw, distinct, dropped and clean rows per capture file, plus a total row.
WITH clean_keys AS (
    SELECT DISTINCT flow_key FROM flows
    WHERE isfinite(COLUMNS(* EXCLUDE (flow_key, capture_file, line_no, observed_at, ingested_at, destination_port, label)))
      AND destination_port IS NOT NULL
),
per_key AS (
    SELECT f.capture_file, f.flow_key, count(*) AS raw, max(CASE WHEN c.flow_key IS NULL THEN 0 ELSE 1 END) AS is_clean
    FROM flows f LEFT JOIN clean_keys c USING (flow_key) GROUP BY f.capture_file, f.flow_key
),
per_file AS (
    SELECT capture_file, CAST(sum(raw) AS BIGINT) AS raw_rows, CAST(count(*) AS BIGINT) AS distinct_rows,
           CAST(sum(1 - is_clean) AS BIGINT) AS dropped_rows, CAST(sum(is_clean) AS BIGINT) AS clean_rows
    FROM per_key GROUP BY capture_file
)
SELECT * FROM per_file
UNION ALL
SELECT NULL, CAST(sum(raw_rows) AS BIGINT), CAST(sum(distinct_rows) AS BIGINT),
       CAST(sum(dropped_rows) AS BIGINT), CAST(sum(clean_rows) AS BIGINT) FROM per_file
