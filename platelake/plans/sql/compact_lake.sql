-- The number of files is left out.
SELECT table_name, event_date, count(*) AS rows_before, count(DISTINCT stored_rows) AS rows_after
FROM stored_rows
GROUP BY table_name, event_date
