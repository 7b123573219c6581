WITH moves AS (
    SELECT plate_text, lag(source) OVER in_time AS from_source, source AS to_source,
           (epoch_us(event_time) - epoch_us(lag(event_time) OVER in_time)) / 1e6 AS seconds
    FROM (SELECT DISTINCT plate_text, event_time, source FROM sightings)
    WINDOW in_time AS (PARTITION BY plate_text ORDER BY event_time, source)
)
SELECT from_source, to_source, count(*) AS hops, count(DISTINCT plate_text) AS plates,
       list(seconds ORDER BY seconds)[ceil(count(*) * 0.5)::BIGINT] AS median_seconds,
       list(seconds ORDER BY seconds)[ceil(count(*) * 0.9)::BIGINT] AS p90_seconds
FROM moves
WHERE from_source <> to_source AND seconds > 0 AND seconds <= 3600
GROUP BY from_source, to_source
