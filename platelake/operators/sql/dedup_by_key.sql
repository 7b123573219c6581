SELECT plate_text AS plateText, country_name AS countryName, event_time AS createDateTime, frame_id,
       plate_pos, source, received_at, plate_confidence, count(*) OVER same_key AS merged
FROM detections
WINDOW same_key AS (PARTITION BY plate_text, country_name, event_time)
QUALIFY row_number() OVER (
    same_key
    ORDER BY frame_id NULLS LAST, plate_pos, source, received_at, plate_confidence DESC NULLS LAST
) = 1
