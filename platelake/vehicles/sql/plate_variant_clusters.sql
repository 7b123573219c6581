-- DuckDB's own edit distance counts bytes, so one edit is spelt out by code points.
WITH RECURSIVE moments AS (SELECT DISTINCT source, event_time, plate_text FROM sightings),
close_by AS (
    SELECT DISTINCT one.plate_text AS a, other.plate_text AS b
    FROM moments AS one JOIN moments AS other
        ON one.source = other.source
       AND abs(epoch_us(one.event_time) - epoch_us(other.event_time)) <= 2000000
),
links AS (
    SELECT * FROM close_by
    WHERE len([i FOR i IN range(length(a) + 1) IF a[:i] = b[:i]
               AND (a[i + 2:] IN (b[i + 1:], b[i + 2:]) OR a[i + 1:] = b[i + 2:])]) > 0
),
texts AS (SELECT plate_text, count(*) AS sightings FROM sightings GROUP BY ALL),
reachable(plate_text, member) AS (
    SELECT plate_text, plate_text FROM texts
    UNION
    SELECT plate_text, b FROM reachable JOIN links ON member = a
)
SELECT own.plate_text, own.sightings,
       first(member ORDER BY other.sightings DESC, member) AS canonical_text,
       count(*) AS cluster_size
FROM texts AS own
JOIN reachable USING (plate_text)
JOIN texts AS other ON other.plate_text = member
GROUP BY own.plate_text, own.sightings
