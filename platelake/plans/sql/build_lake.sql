SELECT table_name, event_time::DATE AS event_date, count(*) AS row_count, count(*) AS distinct_ids,
       count(DISTINCT event_time) AS distinct_times
FROM derived_rows
GROUP BY ALL
