-- Ids are any distinct numbers, so they are left out.
SELECT frame_id, body_style AS Name, plate.car.bodyStyle[1].confidence AS Confidence,
       event_time AS createDateTime
FROM detections
