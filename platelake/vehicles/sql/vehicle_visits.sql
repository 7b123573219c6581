WITH marked AS (
    SELECT *, event_time - lag(event_time) OVER in_time > INTERVAL 300 SECOND AS opens
    FROM sightings WINDOW in_time AS (PARTITION BY source, plate_text ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER in_time AS visit
    FROM marked WINDOW in_time AS (PARTITION BY source, plate_text ORDER BY event_time)
)
SELECT source, plate_text, min(event_time) AS visit_start, max(event_time) AS visit_end,
       (epoch_us(visit_end) - epoch_us(visit_start)) / 1e6 AS seconds, count(*) AS sightings,
       max(plate_confidence) AS best_confidence
FROM numbered
GROUP BY source, plate_text, visit
