SELECT table_name, event_time::DATE AS event_date, count(*) AS row_count, count(*) AS distinct_ids
FROM derived_rows
GROUP BY ALL
