WITH texts AS (
    SELECT timestamp, trim(timestamp, ' ') AS text, event_time AS iso, count(*) AS frames
    FROM frames GROUP BY ALL
),
attempts AS (
    SELECT *,
           epoch_ms(try_cast(regexp_extract(text, '^\d{10}$') AS BIGINT) * 1000) AS seconds,
           epoch_ms(try_cast(regexp_extract(text, '^\d{13}$') AS BIGINT)) AS millis,
           try_strptime(regexp_extract(text, '^\d\d/\d\d/\d{4} \d\d:\d\d:\d\d$'),
                        '%d/%m/%Y %H:%M:%S') AS day_first
    FROM texts
)
SELECT timestamp,
       CASE WHEN coalesce(text, '') = '' THEN 'missing' WHEN iso IS NOT NULL THEN 'iso'
            WHEN seconds IS NOT NULL THEN 'epoch_seconds'
            WHEN millis IS NOT NULL THEN 'epoch_millis'
            WHEN day_first IS NOT NULL THEN 'day_first' ELSE 'unreadable' END AS form,
       coalesce(iso, seconds, millis, day_first) AS event_time, frames
FROM attempts
