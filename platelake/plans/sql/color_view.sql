SELECT frame_id AS frameID, plate.car.color[1].name AS colorName,
       plate.car.color[1].confidence AS colorConfidence, timestamp AS createDate
FROM log_detections
