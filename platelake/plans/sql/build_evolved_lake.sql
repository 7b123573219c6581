WITH both_shapes AS (
    SELECT event_time, plate.text AS plate_text, plate.car.bodyStyle[1].name AS body_style,
           plate.car.color[1].name AS color, plate.car.makeModelYear[1].make AS make,
           plate.car.makeModelYear[1].model AS model, plate.car.makeModelYear[1].year AS year,
           plate.country[1].name AS country_name, plate.country[1].code AS country_code,
           plate.country[1].state AS state
    FROM (
        SELECT event_time, plate FROM detections
        UNION ALL BY NAME SELECT event_time, unnest(plates) AS plate FROM newer_frames
    )
), labelled AS (
    SELECT 'bodyStyle' AS table_name, event_time, [body_style] AS texts FROM both_shapes
    UNION ALL SELECT 'color', event_time, [color] FROM both_shapes
    UNION ALL SELECT 'makeModelYear', event_time, [model, make, year] FROM both_shapes
    UNION ALL SELECT 'country', event_time, [country_name, state, country_code] FROM both_shapes
    UNION ALL SELECT DISTINCT 'plate', event_time, [country_name, plate_text] FROM both_shapes
    UNION ALL
    SELECT DISTINCT 'car', event_time, [color, body_style, plate_text, make] FROM both_shapes
)
SELECT table_name, event_time::DATE AS event_date, count(*) AS row_count, count(*) AS distinct_ids,
       count(DISTINCT event_time) AS distinct_times, count(DISTINCT texts) AS distinct_labels,
       sum(len(texts) - list_count(texts))::BIGINT AS null_labels
FROM labelled
GROUP BY ALL
