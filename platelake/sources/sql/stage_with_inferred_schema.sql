WITH found AS (
    SELECT logs.path, tree.type, try_cast(tree.atom AS DOUBLE) AS number,
           replace(regexp_replace(tree.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS field_path
    FROM logs, json_tree(document) AS tree
    WHERE tree.fullkey <> '$' AND tree.type <> 'NULL'
), leaves AS (
    SELECT field_path,
           CASE WHEN bool_and(type LIKE '%BIGINT') THEN 'bigint'
                WHEN bool_and(type LIKE '%BIGINT' OR type = 'DOUBLE') THEN 'double'
                WHEN bool_and(type = 'BOOLEAN') THEN 'boolean'
                ELSE 'string' END AS data_type,
           count(*) AS value_count, count(DISTINCT path) AS files,
           if(data_type IN ('bigint', 'double'), max(number), NULL) AS max_number
    FROM found GROUP BY field_path
    HAVING NOT bool_and(type = 'OBJECT') AND NOT bool_and(type = 'ARRAY')
    QUALIFY row_number() OVER (
        PARTITION BY lower(field_path) ORDER BY count(DISTINCT path) DESC, field_path DESC) = 1
)
SELECT * FROM leaves leaf WHERE NOT EXISTS (
    SELECT 1 FROM leaves above
    WHERE starts_with(leaf.field_path, above.field_path || '.')
        OR starts_with(leaf.field_path, above.field_path || '[]')
)
UNION ALL BY NAME
SELECT count(*) AS files FROM files WHERE is_json AND path NOT IN (SELECT path FROM logs)
