SELECT source, frame_id, timestamp, plate_pos, color, body_style, make FROM detections
