-- DuckDB's own edit distance counts bytes, so one edit is spelt out by code points.
WITH terms AS (
    SELECT plate_text AS term, translate(upper(plate_text), ' -', '') AS a FROM requested_plates
),
stored AS (
    SELECT plateText AS plate_text, translate(upper(plateText), ' -', '') AS b,
           count(*) AS stored_rows, max(createDateTime) AS last_seen
    FROM stored_rows WHERE table_name = 'plate' GROUP BY ALL
),
alike AS (
    SELECT * FROM terms JOIN stored
        ON abs(length(a) - length(b)) <= 1 AND (a[1] = b[1] OR a[-1] = b[-1] OR length(a) = 1)
    WHERE a <> '' AND b <> ''
)
SELECT term, plate_text, (a <> b)::INT AS distance, stored_rows, last_seen
FROM alike
WHERE len([i FOR i IN range(length(a) + 1) IF a[:i] = b[:i]
           AND (a[i + 2:] IN (b[i + 1:], b[i + 2:]) OR a[i + 1:] = b[i + 2:])]) > 0
