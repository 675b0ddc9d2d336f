-- Data lines whose comma-separated field count differs from their header's.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(any_value(line), '\r$', '') AS line
    FROM capture_lines WHERE file_name LIKE '%.csv' GROUP BY file_name, line_no
),
h AS (SELECT file_name, len(string_split(line, ',')) AS n_header_fields FROM lines WHERE line_no = 1)
SELECT l.file_name, l.line_no, CAST(len(string_split(l.line, ',')) AS INTEGER) AS n_fields,
       CAST(h.n_header_fields AS INTEGER) AS n_header_fields
FROM lines l JOIN h USING (file_name)
WHERE l.line_no > 1 AND len(string_split(l.line, ',')) <> h.n_header_fields
