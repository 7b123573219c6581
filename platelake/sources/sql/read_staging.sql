SELECT source, event_time::DATE AS event_date, count(*) AS frames,
       coalesce(sum(len(plates)), 0)::BIGINT AS detections
FROM frames
GROUP BY ALL
