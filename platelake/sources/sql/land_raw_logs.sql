WITH winners AS (
    SELECT * FROM files WHERE is_json AND content IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY modified_at DESC, path DESC) = 1
),
attempts AS (
    SELECT object_key, count(*) AS matching_files, count(*) - count(content) AS failed_files
    FROM files WHERE is_json GROUP BY ALL
)
SELECT object_key, if(path IS NULL, 'failed', 'landed') AS status, path,
       strlen(content) AS size_bytes, md5(content) AS content_md5, matching_files, failed_files
FROM attempts LEFT JOIN winners USING (object_key)
