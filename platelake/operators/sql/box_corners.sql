SELECT source, frame_id, timestamp, plate_pos,
       plate.warpedBox[1] AS plate_left, plate.warpedBox[2] AS plate_top,
       plate.warpedBox[5] AS plate_right, plate.warpedBox[6] AS plate_bottom
FROM detections
