-- Each capture file's header fields with the column name each maps to.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(any_value(line), '\r$', '') AS line
    FROM capture_lines WHERE file_name LIKE '%.csv' GROUP BY file_name, line_no
),
hdr AS (
    SELECT file_name, generate_subscripts(f, 1) AS position, unnest(f) AS raw_name
    FROM (SELECT file_name, string_split(line, ',') AS f FROM lines WHERE line_no = 1)
),
hn AS (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(
                  lower(regexp_replace(raw_name, '^\s+|\s+$', '', 'g')), '/s$', '_per_s'),
                  '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS base
    FROM hdr
),
names AS (
    SELECT file_name, CAST(position AS INTEGER) AS position, raw_name,
           CASE WHEN row_number() OVER (PARTITION BY file_name, base ORDER BY position) > 1
                THEN base || '_1' ELSE base END AS column_name
    FROM hn
)
SELECT * FROM names
