-- Ids are any distinct numbers, so they are left out.
SELECT frame_id, model, make, plate.car.makeModelYear[1].year AS year,
       plate.car.makeModelYear[1].confidence AS Confidence, event_time AS createDateTime
FROM detections
