SELECT frame_id, plate.text AS plateText, plate.confidences[2] AS plateConfidenceV1,
       plate.confidences[3] AS plateConfidenceV2, timestamp AS createDate
FROM log_detections
