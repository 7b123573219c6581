SELECT date_trunc('week', received_at)::DATE AS week_start, body ->> 'table_name' AS table_name,
       coalesce(array_to_string(
           list_sort(list_distinct([lower(key) FOR key IN json_keys(body, 'filters')])), ','
       ), '') AS filter_columns,
       count(*) AS requests, count(*) FILTER (json_exists(body, 'limit')) AS with_limit
FROM requests
WHERE json_type(body, 'table_name') = 'VARCHAR'
  AND (NOT json_exists(body, 'filters') OR json_type(body, 'filters') = 'OBJECT')
GROUP BY ALL
