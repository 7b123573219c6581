-- The terms that all statements are written in. Times are UTC, without a zone.
WITH frames AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
           CASE WHEN regexp_full_match(trim(timestamp, ' '),
                    '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                THEN make_timestamp(epoch_us(try_cast(regexp_replace(trim(timestamp, ' '),
                    '([ T][\d:.]+)$', '\1Z') AS TIMESTAMPTZ)))
           END AS event_time
    FROM frame_logs
),
newer_frames AS (
    SELECT *, CASE WHEN timestamp BETWEEN -62135596800000 AND 253402300799999
                   THEN epoch_ms(timestamp) END AS event_time
    FROM frame_logs_v2
),
detections AS (
    SELECT *,
           plate.text AS plate_text,
           plate.confidences[1] AS plate_confidence,
           plate.country[1].name AS country_name,
           plate.country[1].code AS country_code,
           plate.car.bodyStyle[1].name AS body_style,
           plate.car.color[1].name AS color,
           plate.car.makeModelYear[1].make AS make,
           plate.car.makeModelYear[1].model AS model
    FROM (
        SELECT * EXCLUDE (plates), unnest(plates) AS plate, len(plates)::INT AS plates_in_frame,
               unnest(range(len(plates)))::INT AS plate_pos
        FROM frames
    )
),
sightings AS (
    SELECT * FROM detections WHERE event_time IS NOT NULL AND plate_text <> ''
),
-- One row for each row of the six tables that the frames give.
derived_rows AS (
    SELECT unnest(['bodyStyle', 'color', 'makeModelYear', 'country']) AS table_name, event_time
    FROM detections
    UNION ALL
    SELECT 'car', event_time FROM detections
    GROUP BY plate_text, color, body_style, make, event_time
    UNION ALL
    SELECT 'plate', event_time FROM detections GROUP BY plate_text, country_name, event_time
),
files AS (
    SELECT * REPLACE (make_timestamp(epoch_us(modified_at)) AS modified_at),
           'recognizer_logs/' || split_part(path, '/', -1) AS object_key,
           ends_with(path, '.json') AS is_json,
           CASE WHEN json_type(try_cast(content AS JSON)) = 'OBJECT' THEN content END AS document
    FROM log_files
),
json_values AS (
    SELECT files.path, modified_at, tree.type,
           replace(regexp_replace(tree.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS field_path
    FROM files, json_tree(document) AS tree
    WHERE is_json AND tree.fullkey <> '$'
),
field_types(pattern, types) AS (
    VALUES ('frame_id', 'U?BIGINT'),
           ('timestamp|plates\[\]\.text', 'VARCHAR|U?BIGINT'),
           ('plates\[\]\.country\[\]\.(code|name|state)', 'VARCHAR|U?BIGINT'),
           ('plates\[\]\.car\.(bodyStyle|color)\[\]\.name', 'VARCHAR|U?BIGINT'),
           ('plates\[\]\.car\.makeModelYear\[\]\.(make|model|year)', 'VARCHAR|U?BIGINT'),
           ('plates|plates\[\]\.(warpedBox|confidences|country)', 'ARRAY'),
           ('plates\[\]\.car\.(warpedBox|bodyStyle|color|makeModelYear)', 'ARRAY'),
           ('plates\[\](\.car|\.(country|car\.(bodyStyle|color|makeModelYear))\[\])?', 'OBJECT'),
           ('plates\[\]\.(warpedBox|confidences|car\.warpedBox)\[\]', 'DOUBLE|U?BIGINT'),
           ('plates\[\]\.(car|(country|car\.(bodyStyle|color|makeModelYear))\[\])\.confidence',
            'DOUBLE|U?BIGINT')
),
-- The well-formed JSON files.
logs AS (
    SELECT *, (document ->> 'frame_id')::BIGINT AS frame_id, document ->> 'timestamp' AS timestamp,
           CASE WHEN json_type(document, 'plates') = 'ARRAY'
                THEN json_extract(document, '$.plates[*]') END AS plates,
           CASE WHEN regexp_full_match(trim(timestamp, ' '),
                    '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                THEN make_timestamp(epoch_us(try_cast(regexp_replace(trim(timestamp, ' '),
                    '([ T][\d:.]+)$', '\1Z') AS TIMESTAMPTZ)))
           END AS event_time
    FROM files
    WHERE is_json AND document IS NOT NULL AND path NOT IN (
        SELECT path
        FROM json_values
        JOIN (
            SELECT field_path, type
            FROM (SELECT DISTINCT field_path, type FROM json_values WHERE type <> 'NULL'),
                 field_types
            WHERE regexp_full_match(field_path, pattern) AND NOT regexp_full_match(type, types)
        ) USING (field_path, type)
    )
),
log_detections AS (
    SELECT *, from_json(plate_json, '{
               "text": "VARCHAR", "warpedBox": ["DOUBLE"], "confidences": ["DOUBLE"],
               "country": [{"code": "VARCHAR", "name": "VARCHAR", "state": "VARCHAR",
                            "confidence": "DOUBLE"}],
               "car": {"confidence": "DOUBLE", "warpedBox": ["DOUBLE"],
                       "bodyStyle": [{"name": "VARCHAR", "confidence": "DOUBLE"}],
                       "color": [{"name": "VARCHAR", "confidence": "DOUBLE"}],
                       "makeModelYear": [{"make": "VARCHAR", "model": "VARCHAR", "year": "VARCHAR",
                                          "confidence": "DOUBLE"}]}}') AS plate
    FROM (
        SELECT path, frame_id, timestamp, event_time, document -> 'duration' AS duration,
               unnest(plates) AS plate_json, unnest(range(len(plates)))::INT AS plate_pos
        FROM logs
    )
),
stored_rows AS (
    SELECT * REPLACE (make_timestamp(epoch_us(createDateTime)) AS createDateTime),
           make_timestamp(epoch_us(createDateTime))::DATE AS event_date
    FROM (
        SELECT 'bodyStyle' AS table_name, bodyStyle_id AS row_id, * FROM lake_body_style
        UNION ALL BY NAME
        SELECT 'car' AS table_name, car_id AS row_id, * FROM lake_car
        UNION ALL BY NAME
        SELECT 'color' AS table_name, color_id AS row_id, * FROM lake_color
        UNION ALL BY NAME
        SELECT 'country' AS table_name, country_id AS row_id, * FROM lake_country
        UNION ALL BY NAME
        SELECT 'makeModelYear' AS table_name, makeModelYear_id AS row_id, *
        FROM lake_make_model_year
        UNION ALL BY NAME
        SELECT 'plate' AS table_name, plateWarpedBox_id AS row_id, * FROM lake_plate
    )
),
requests AS (
    SELECT DISTINCT request_id, make_timestamp(epoch_us(received_at)) AS received_at,
           CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS body
    FROM lookup_requests
),
requested_plates AS (
    SELECT body ->> '$.filters.plateText' AS plate_text, min(received_at) AS first_asked
    FROM requests
    WHERE (body ->> 'table_name') = 'plate' AND json_type(body, '$.filters.plateText') = 'VARCHAR'
    GROUP BY ALL
)
