SELECT frame_id, plate.car.confidence AS globalConfidence, timestamp AS createDate
FROM log_detections
