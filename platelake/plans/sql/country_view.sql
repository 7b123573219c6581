SELECT frame_id AS frameID,
       plate.country[1].name AS country, plate.country[1].state AS countryState,
       plate.country[1].code AS countryCode, plate.country[1].confidence AS countryConfidence,
       timestamp AS createDate
FROM log_detections
