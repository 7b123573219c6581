SELECT *
FROM (
    SELECT path, plate_pos, frame_id, plate.text AS plate_text,
           if(json_type(duration) LIKE '%BIGINT', try_cast(duration AS BIGINT), NULL) AS duration,
           if(json_type(plate_json, 'lane') LIKE '%BIGINT',
              try_cast(plate_json ->> 'lane' AS BIGINT), NULL) AS lane,
           if(json_type(plate_json, '$.car.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(plate_json ->> '$.car.speed' AS DOUBLE), NULL) AS speed
    FROM log_detections
)
WHERE coalesce(duration, lane, speed) IS NOT NULL
