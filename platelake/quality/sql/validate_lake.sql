WITH stored(table_name, columns, expected, row_count) AS (
    SELECT 'bodyStyle', (SELECT count(*) FROM (DESCRIBE lake_body_style)), 5, count(*)
    FROM lake_body_style
    UNION ALL SELECT 'car', (SELECT count(*) FROM (DESCRIBE lake_car)), 11, count(*)
    FROM lake_car
    UNION ALL SELECT 'color', (SELECT count(*) FROM (DESCRIBE lake_color)), 5, count(*)
    FROM lake_color
    UNION ALL SELECT 'country', (SELECT count(*) FROM (DESCRIBE lake_country)), 7, count(*)
    FROM lake_country
    UNION ALL SELECT 'makeModelYear', (SELECT count(*) FROM (DESCRIBE lake_make_model_year)), 7,
                     count(*)
    FROM lake_make_model_year
    UNION ALL SELECT 'plate', (SELECT count(*) FROM (DESCRIBE lake_plate)), 11, count(*)
    FROM lake_plate
)
SELECT 'columns' AS check_name, table_name, columns AS observed, columns = expected AS passed
FROM stored
UNION ALL
SELECT 'has_rows', table_name, row_count, row_count > 0 FROM stored
UNION ALL
SELECT 'body_style_orphans', 'car', count(*), count(*) = 0
FROM lake_car AS car
ANTI JOIN lake_body_style AS style
    ON car.bodyStyle = style.Name AND car.createDateTime = style.createDateTime
