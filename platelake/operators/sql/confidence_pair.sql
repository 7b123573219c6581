SELECT source, frame_id, timestamp, plate_pos,
       plate.confidences[1] AS first_confidence, plate.confidences[2] AS second_confidence
FROM detections
