-- Ids are any distinct numbers, so they are left out.
SELECT frame_id, country_name AS country, plate.country[1].state AS countryState,
       country_code AS countryCode, plate.country[1].confidence AS countryConfidence,
       event_time AS createDateTime
FROM detections
