SELECT source,
       time_bucket(INTERVAL 15 MINUTE, event_time) - quarters * INTERVAL 15 MINUTE AS window_start,
       count(*) AS frames, coalesce(sum(found), 0)::BIGINT AS detections
FROM (SELECT * EXCLUDE (plates), len(plates) AS found, unnest(range(4)) AS quarters FROM frames)
WHERE event_time BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 1 HOUR
GROUP BY ALL
