SELECT path, if(logs.document IS NULL, 'quarantined', 'staged') AS status, frame_id, timestamp,
       event_time::DATE AS event_date, len(plates)::INT AS detections,
       plates[1] ->> 'text' AS first_text, plates[1] ->> '$.car.makeModelYear[0].year' AS first_year
FROM files LEFT JOIN logs USING (path)
WHERE files.is_json
