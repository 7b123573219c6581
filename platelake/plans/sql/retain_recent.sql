SELECT path, source, modified_at::DATE AS log_date, strlen(content) AS size_bytes
FROM files
WHERE log_date >= '2024-12-13'
