SELECT frame_id AS frameID,
       plate.car.warpedBox[1] AS warpedBoxV1, plate.car.warpedBox[2] AS warpedBoxV2,
       plate.car.warpedBox[5] AS warpedBoxV3, plate.car.warpedBox[6] AS warpedBoxV4,
       timestamp AS createDate
FROM log_detections
