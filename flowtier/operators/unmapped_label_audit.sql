-- Unlisted labels with their count and the listed label they probably mean.
WITH dist AS (
    SELECT * EXCLUDE (_r) FROM (
        SELECT *, row_number() OVER (PARTITION BY flow_key ORDER BY capture_file, line_no) AS _r
        FROM flows) WHERE _r = 1
),
per_label AS (SELECT label, CAST(count(*) AS BIGINT) AS n FROM dist GROUP BY label)
SELECT pl.label, pl.n, lt.label AS likely_label, lt.risk_tier AS likely_tier
FROM per_label pl
LEFT JOIN label_tiers lt ON lower(trim(lt.label)) = lower(regexp_replace(pl.label, '^\s+|\s+$', '', 'g'))
WHERE pl.label IS NULL OR pl.label NOT IN (SELECT label FROM label_tiers)
