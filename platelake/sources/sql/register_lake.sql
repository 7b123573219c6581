SELECT table_name, event_date, count(*) AS row_count, min(row_id) AS min_id, max(row_id) AS max_id
FROM stored_rows
GROUP BY ALL
