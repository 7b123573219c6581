SELECT path, plate_pos, frame_id AS frameID,
       plate.car.bodyStyle[1].name AS bodyStyleName,
       plate.car.bodyStyle[1].confidence AS bodyStyleConfidence,
       plate.car.color[1].name AS colorName, plate.car.color[1].confidence AS colorConfidence,
       plate.car.makeModelYear[1].model AS model,
       plate.car.makeModelYear[1].confidence AS makeModelConfidence,
       plate.car.makeModelYear[1].make AS make, plate.car.makeModelYear[1].year AS year,
       plate.car.warpedBox[1] AS carBoxV1, plate.car.warpedBox[2] AS carBoxV2,
       plate.car.warpedBox[5] AS carBoxV3, plate.car.warpedBox[6] AS carBoxV4,
       plate.car.confidence AS globalConfidence,
       plate.country[1].name AS country, plate.country[1].state AS countryState,
       plate.country[1].code AS countryCode, plate.country[1].confidence AS countryConfidence,
       plate.text AS plateText,
       plate.warpedBox[1] AS plateBoxV0, plate.warpedBox[2] AS plateBoxV1,
       plate.warpedBox[5] AS plateBoxV4, plate.warpedBox[6] AS plateBoxV5,
       plate.confidences[2] AS plateConfidenceV1, plate.confidences[3] AS plateConfidenceV2,
       timestamp AS createDate
FROM log_detections
