SELECT frame_id AS frameID, plate.car.bodyStyle[1].name AS bodyStyleName,
       plate.car.bodyStyle[1].confidence AS bodyStyleConfidence, timestamp AS createDate
FROM log_detections
