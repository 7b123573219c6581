SELECT table_name, count(row_id) AS row_count, count(row_id) > 0 AS has_rows
FROM unnest(['bodyStyle', 'car', 'color', 'country', 'makeModelYear', 'plate']) AS lake(table_name)
LEFT JOIN stored_rows USING (table_name)
GROUP BY table_name
