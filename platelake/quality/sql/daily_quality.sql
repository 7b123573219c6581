WITH parents AS (
    SELECT table_name, coalesce(Name, make, country) AS label, createDateTime FROM stored_rows
),
checked AS (
    SELECT table_name, event_date, row_id, EXISTS (
        FROM (VALUES ('car', 'bodyStyle', bodyStyle), ('car', 'color', color),
                     ('car', 'makeModelYear', make), ('plate', 'country', countryName)
        ) AS needed(child_table, parent_table, label)
        WHERE child_table = child.table_name AND NOT EXISTS (
            FROM parents
            WHERE parents.table_name = parent_table
              AND parents.label IS NOT DISTINCT FROM needed.label
              AND parents.createDateTime IS NOT DISTINCT FROM child.createDateTime
        )
    ) AS is_orphan
    FROM stored_rows AS child
)
SELECT lake.table_name, days.event_date, count(row_id) AS row_count,
       count(row_id) - count(DISTINCT row_id) AS duplicate_ids,
       count(*) FILTER (is_orphan) AS orphans,
       row_count > 0 AND duplicate_ids = 0 AND orphans = 0 AS passed
FROM unnest(['bodyStyle', 'car', 'color', 'country', 'makeModelYear', 'plate']) AS lake(table_name)
JOIN (SELECT DISTINCT event_date FROM stored_rows) AS days ON true
LEFT JOIN checked
    ON checked.table_name = lake.table_name
   AND checked.event_date IS NOT DISTINCT FROM days.event_date
GROUP BY lake.table_name, days.event_date
