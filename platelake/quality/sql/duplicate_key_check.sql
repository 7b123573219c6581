SELECT table_name, plateText, color, bodyStyle, make, countryName, createDateTime,
       count(*) AS row_count, count(DISTINCT row_id) AS distinct_ids, min(row_id) AS lowest_id
FROM stored_rows
WHERE table_name IN ('car', 'plate')
GROUP BY ALL
HAVING row_count > 1
