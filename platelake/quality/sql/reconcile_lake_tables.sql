SELECT frame_id, createDateTime,
       count(*) FILTER (table_name = 'bodyStyle') AS body_style_rows,
       count(*) FILTER (table_name = 'color') AS color_rows,
       count(*) FILTER (table_name = 'country') AS country_rows,
       count(*) FILTER (table_name = 'makeModelYear') AS make_model_year_rows,
       list_unique([count(DISTINCT bodyStyle_id), count(DISTINCT color_id),
                    count(DISTINCT country_id), count(DISTINCT makeModelYear_id)]) = 1
           AS only_repeats
FROM stored_rows
GROUP BY frame_id, createDateTime
HAVING list_unique([body_style_rows, color_rows, country_rows, make_model_year_rows]) > 1
