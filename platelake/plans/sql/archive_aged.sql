SELECT log_date,
       CASE WHEN log_date >= '2024-12-13' THEN 'active'
            WHEN log_date >= '2023-12-13' THEN 'archived' ELSE 'expired' END AS tier,
       count(*) AS frames, coalesce(sum(len(plates)), 0)::BIGINT AS detections
FROM (SELECT coalesce(event_time, received_at)::DATE AS log_date, plates FROM frames)
GROUP BY log_date
