SELECT source, frame_id, timestamp, len(plates)::INT AS detections,
       min(received_at) AS first_received, max(received_at) AS last_received, count(*) AS copies
FROM frames
GROUP BY source, frame_id, timestamp, plates
