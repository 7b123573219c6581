SELECT car_id, frame_id, color, bodyStyle, plateText, make,
       warpedBoxV1, warpedBoxV2, warpedBoxV3, warpedBoxV4, createDateTime, event_date
FROM stored_rows
WHERE table_name = 'car'
