SELECT plate_text, lag(source) OVER in_time AS from_source,
       lag(event_time) OVER in_time AS from_time,
       source AS to_source, event_time AS to_time,
       sqrt((x_km - lag(x_km) OVER in_time) ** 2 + (y_km - lag(y_km) OVER in_time) ** 2)
           AS distance_km,
       (epoch_us(to_time) - epoch_us(from_time)) / 1e6 AS seconds
FROM (SELECT DISTINCT plate_text, event_time, source FROM sightings) JOIN cameras USING (source)
WHERE x_km IS NOT NULL AND y_km IS NOT NULL
WINDOW in_time AS (PARTITION BY plate_text ORDER BY event_time, source)
QUALIFY distance_km > 5 AND (seconds = 0 OR distance_km / seconds * 3600 > 200)
