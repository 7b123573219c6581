SELECT path, source, row_number() OVER (PARTITION BY source ORDER BY md5(path), path) AS draw,
       count(*) OVER (PARTITION BY source) AS source_files
FROM files
WHERE is_json
QUALIFY draw <= ceil(source_files / 20)
