SELECT source, frame_id, timestamp, plate_pos,
       ('0x' || md5(concat(source, ':', frame_id, ':', timestamp, ':', plate_pos))[:15])::BIGINT
           AS detection_id,
       count(*) AS occurrences
FROM detections
GROUP BY ALL
