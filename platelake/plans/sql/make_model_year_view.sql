SELECT frame_id AS frameID, plate.car.makeModelYear[1].model AS model,
       plate.car.makeModelYear[1].confidence AS makeModelConfidence,
       plate.car.makeModelYear[1].make AS make, plate.car.makeModelYear[1].year AS year,
       timestamp AS createDate
FROM log_detections
