SELECT site, date_trunc('hour', event_time) AS hour_start, count(*) AS frames,
       count(*) FILTER (coalesce(len(plates), 0) = 0) AS empty_frames,
       coalesce(sum(len(plates)), 0)::BIGINT AS detections,
       len(list_distinct(flatten(list([nullif(p.text, '') FOR p IN plates])))) AS distinct_plates,
       count(DISTINCT source) AS active_cameras
FROM frames LEFT JOIN cameras USING (source)
WHERE event_time IS NOT NULL
GROUP BY site, hour_start
