SELECT coalesce(event_time, received_at)::DATE AS log_date, source, frame_id, timestamp,
       received_at, len(plates)::INT AS detections
FROM frames
WHERE log_date BETWEEN '2024-11-28' AND '2024-12-01'
