SELECT source, frame_id, event_time, plate_pos, plates_in_frame, plate_text, plate_confidence,
       country_code, body_style, color, make, model,
       plate.car IS NOT NULL AS has_car, plate.car.confidence AS car_confidence
FROM detections
