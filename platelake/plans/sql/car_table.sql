-- Ids are any distinct numbers, so they are left out.
SELECT frame_id, color, body_style AS bodyStyle, plate_text AS plateText, make,
       plate.car.warpedBox[1] AS warpedBoxV1, plate.car.warpedBox[2] AS warpedBoxV2,
       plate.car.warpedBox[5] AS warpedBoxV3, plate.car.warpedBox[6] AS warpedBoxV4,
       event_time AS createDateTime
FROM detections
QUALIFY row_number() OVER (
    PARTITION BY plate_text, color, body_style, make, event_time
    ORDER BY frame_id NULLS LAST, plate_pos, warpedBoxV1 NULLS FIRST, warpedBoxV2 NULLS FIRST,
             warpedBoxV3 NULLS FIRST, warpedBoxV4 NULLS FIRST
) = 1
