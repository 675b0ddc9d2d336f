-- Destination port digest: first 16 hex digits of SHA-256 of its decimal text.
WITH dist AS (
    SELECT * EXCLUDE (_r) FROM (
        SELECT *, row_number() OVER (PARTITION BY flow_key ORDER BY capture_file, line_no) AS _r
        FROM flows) WHERE _r = 1
)
SELECT flow_key, destination_port, substr(sha256(CAST(destination_port AS VARCHAR)), 1, 16) AS destination_port_hash
FROM dist
