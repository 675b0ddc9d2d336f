-- Gap-free ordinal in (capture_file, line_no) order and the hashed flow ID.
WITH dist AS (
    SELECT * EXCLUDE (_r) FROM (
        SELECT *, row_number() OVER (PARTITION BY flow_key ORDER BY capture_file, line_no) AS _r
        FROM flows) WHERE _r = 1
),
o AS (SELECT flow_key, row_number() OVER (ORDER BY capture_file, line_no, flow_key) - 1 AS ordinal FROM dist)
SELECT flow_key, CAST(ordinal AS BIGINT) AS ordinal,
       substr(sha256('flow_' || ordinal || '_42'), 1, 20) AS flow_id
FROM o
