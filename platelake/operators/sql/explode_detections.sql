SELECT source, frame_id, timestamp, plate_pos, plate_text FROM detections
