-- Ids are any distinct numbers, so they are left out.
SELECT frame_id, country_name AS countryName, plate_text AS plateText,
       plate.warpedBox[1] AS warpedBoxV0, plate.warpedBox[2] AS warpedBoxV1,
       plate.warpedBox[5] AS warpedBoxV4, plate.warpedBox[6] AS warpedBoxV5,
       plate.confidences[1] AS globalConfidencev1, plate.confidences[2] AS globalConfidencev2,
       event_time AS createDateTime
FROM detections
QUALIFY row_number() OVER (
    PARTITION BY plate_text, country_name, event_time
    ORDER BY frame_id NULLS LAST, plate_pos, warpedBoxV0 NULLS FIRST, warpedBoxV1 NULLS FIRST,
             warpedBoxV4 NULLS FIRST, warpedBoxV5 NULLS FIRST,
             globalConfidencev1 NULLS FIRST, globalConfidencev2 NULLS FIRST
) = 1
