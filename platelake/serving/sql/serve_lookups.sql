WITH served_columns AS (
    SELECT 'bodyStyle' AS table_name, column_name, column_type FROM (DESCRIBE lake_body_style)
    UNION ALL SELECT 'color', column_name, column_type FROM (DESCRIBE lake_color)
    UNION ALL SELECT 'makeModelYear', column_name, column_type FROM (DESCRIBE lake_make_model_year)
    UNION ALL SELECT 'country', column_name, column_type FROM (DESCRIBE lake_country)
    UNION ALL SELECT 'plate', column_name, column_type FROM (DESCRIBE lake_plate)
),
asked AS (
    SELECT request_id, body ->> 'table_name' AS table_name,
           if(json_exists(body, 'filters'), body -> 'filters', '{}') AS filters,
           CASE WHEN NOT json_exists(body, 'limit') THEN 100
                WHEN json_type(body, 'limit') LIKE '%BIGINT' THEN (body ->> 'limit')::HUGEINT
           END AS row_limit
    FROM requests
),
conditions AS (
    SELECT request_id, asked.table_name, column_name, entry.value ->> '$' AS text,
           CASE WHEN column_type = 'VARCHAR' AND entry.type = 'VARCHAR' THEN text
                WHEN column_type LIKE 'TIMESTAMP%' AND regexp_full_match(trim(text, ' '),
                    '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                THEN make_timestamp(epoch_us(try_cast(regexp_replace(trim(text, ' '),
                    '([ T][\d:.]+)$', '\1Z') AS TIMESTAMPTZ)))::VARCHAR
                WHEN entry.type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN NULL
                WHEN column_type = 'DOUBLE' THEN text::DOUBLE::VARCHAR
                WHEN column_type = 'BIGINT' THEN regexp_replace(text, '\.0$', '')
           END AS value
    FROM (SELECT * FROM asked WHERE json_type(filters) = 'OBJECT') AS asked
    JOIN json_each(filters) AS entry ON true
    LEFT JOIN served_columns
        ON served_columns.table_name = asked.table_name AND lower(column_name) = lower(entry.key)
),
valid AS (
    SELECT *, len(json_keys(filters)) AS condition_count
    FROM asked
    WHERE table_name IN (SELECT table_name FROM served_columns)
      AND json_type(filters) = 'OBJECT' AND row_limit >= 0
      AND request_id NOT IN (SELECT request_id FROM conditions WHERE value IS NULL)
),
cells AS (
    UNPIVOT (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM stored_rows)
    ON COLUMNS(* EXCLUDE (table_name, row_id)) INTO NAME column_name VALUE value
),
matching_ids AS (
    SELECT request_id, row_id::BIGINT AS row_id
    FROM conditions JOIN cells USING (table_name, column_name, value) JOIN valid USING (request_id)
    GROUP BY request_id, row_id, condition_count
    HAVING count(*) = condition_count
    UNION
    SELECT request_id, row_id FROM valid JOIN stored_rows USING (table_name)
    WHERE condition_count = 0
),
answers AS (
    SELECT request_id, row_id
    FROM matching_ids JOIN valid USING (request_id) JOIN stored_rows USING (table_name, row_id)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY row_id) <= row_limit
)
SELECT request_id, 200 AS status, count(row_id) AS row_count, min(row_id) AS first_id,
       max(row_id) AS last_id
FROM valid LEFT JOIN answers USING (request_id)
GROUP BY request_id
UNION ALL
SELECT request_id, 400, NULL, NULL, NULL FROM asked ANTI JOIN valid USING (request_id)
