WITH marked AS (
    SELECT site, plate_text, source, event_time,
           event_time - lag(event_time) OVER in_time > INTERVAL 1800 SECOND AS opens
    FROM sightings JOIN cameras USING (source)
    WHERE site IS NOT NULL
      AND event_time BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 1 HOUR
    WINDOW in_time AS (PARTITION BY site, plate_text ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER in_time AS stay
    FROM marked WINDOW in_time AS (PARTITION BY site, plate_text ORDER BY event_time)
)
SELECT site, plate_text, min(event_time) AS stay_start, max(event_time) AS stay_end,
       count(*) AS sightings, count(DISTINCT source) AS sources
FROM numbered
GROUP BY site, plate_text, stay
