SELECT source, frame_id, timestamp, plate_pos, unnest(plate.country[1]) FROM detections
