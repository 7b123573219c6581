SELECT path, object_key, modified_at, strlen(content) AS size_bytes, md5(content) AS content_md5
FROM files
WHERE is_json AND content IS NOT NULL
