WITH landed AS (
    SELECT path FROM files WHERE is_json AND content IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY modified_at DESC, path DESC) = 1
),
found AS (
    SELECT event_time, plate.text AS text, plate.country[1].name AS country,
           plate.car.color[1].name AS color, plate.car.bodyStyle[1].name AS body_style,
           plate.car.makeModelYear[1].make AS make
    FROM log_detections SEMI JOIN landed USING (path)
),
cars AS (SELECT DISTINCT text, color, body_style, make, event_time FROM found)
SELECT 'landed' AS item, count(*) AS row_count FROM landed
UNION ALL SELECT 'staged', count(*) FROM landed SEMI JOIN logs USING (path)
UNION ALL SELECT 'quarantined', count(*) FROM landed ANTI JOIN logs USING (path)
UNION ALL SELECT unnest(['bodyStyle', 'color', 'makeModelYear', 'country']), count(*) FROM found
UNION ALL SELECT 'car', count(*) FROM cars
UNION ALL SELECT 'plate', count(*) FROM (SELECT DISTINCT text, country, event_time FROM found)
UNION ALL SELECT 'orphans', count(*) FROM cars ANTI JOIN found USING (body_style, event_time)
