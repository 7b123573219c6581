SELECT path, source, frame_id, timestamp, event_time::DATE AS event_date,
       len(plates)::INT AS detections, plates[1] ->> 'text' AS first_text
FROM logs
