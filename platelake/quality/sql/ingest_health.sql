SELECT source, modified_at::DATE AS log_date, count(*) AS files,
       count(*) FILTER (NOT is_json) AS ignored,
       count(*) FILTER (is_json AND content IS NULL) AS unreadable,
       count(*) FILTER (is_json AND content = '') AS empty,
       count(*) FILTER (is_json AND content <> '' AND NOT is_log) AS corrupt,
       count(*) FILTER (is_log) AS well_formed,
       coalesce(sum(strlen(content)), 0)::BIGINT AS total_bytes
FROM (SELECT *, path IN (SELECT path FROM logs) AS is_log FROM files)
GROUP BY ALL
