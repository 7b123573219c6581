-- Ids are any distinct numbers, so they are left out.
SELECT frame_id, color AS Name, plate.car.color[1].confidence AS Confidence,
       event_time AS createDateTime
FROM detections
