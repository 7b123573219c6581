SELECT frame_id AS frameID, plate.text AS plateText,
       plate.warpedBox[1] AS warpedBoxV0, plate.warpedBox[2] AS warpedBoxV1,
       plate.warpedBox[5] AS warpedBoxV4, plate.warpedBox[6] AS warpedBoxV5, timestamp AS createDate
FROM log_detections
