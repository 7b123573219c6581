SELECT country_id, json_object(
           'country_id', country_id::VARCHAR, 'frame_id', frame_id::VARCHAR, 'country', country,
           'countryState', countryState, 'countryCode', countryCode,
           'countryConfidence', countryConfidence::VARCHAR,
           'createDateTime', createDateTime::VARCHAR
       )::VARCHAR AS record
FROM stored_rows
WHERE table_name = 'country'
