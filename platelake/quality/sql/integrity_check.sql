WITH children(relation, label, time) AS (
    SELECT 'car_body_style', bodyStyle, createDateTime FROM lake_car
    UNION ALL SELECT 'car_color', color, createDateTime FROM lake_car
    UNION ALL SELECT 'car_make', make, createDateTime FROM lake_car
    UNION ALL SELECT 'plate_country', countryName, createDateTime FROM lake_plate
),
parents(relation, label, time) AS (
    SELECT 'car_body_style', Name, createDateTime FROM lake_body_style
    UNION SELECT 'car_color', Name, createDateTime FROM lake_color
    UNION SELECT 'car_make', make, createDateTime FROM lake_make_model_year
    UNION SELECT 'plate_country', country, createDateTime FROM lake_country
),
checked AS (
    SELECT relation,
           NOT EXISTS (
               FROM parents AS p
               WHERE p.relation = c.relation AND p.label = c.label AND p.time = c.time
           ) AS plain,
           NOT EXISTS (
               FROM parents AS p
               WHERE p.relation = c.relation
                 AND p.label IS NOT DISTINCT FROM c.label AND p.time IS NOT DISTINCT FROM c.time
           ) AS null_safe
    FROM children AS c
)
SELECT relation, count(plain) AS child_rows, count(*) FILTER (plain) AS plain_orphans,
       count(*) FILTER (null_safe) AS null_safe_orphans,
       plain_orphans = 0 AS passed_plain, null_safe_orphans = 0 AS passed_null_safe
FROM unnest(['car_body_style', 'car_color', 'car_make', 'plate_country']) AS relations(relation)
LEFT JOIN checked USING (relation)
GROUP BY relation
