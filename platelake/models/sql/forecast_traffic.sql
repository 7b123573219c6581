-- The forecast comes from a model, so it is left out.
WITH counts AS (
    SELECT site, date_trunc('hour', event_time) AS hour, count(*) AS frames
    FROM frames JOIN cameras USING (source) GROUP BY ALL
),
week AS (
    SELECT site, TIMESTAMP '2025-01-06' + unnest(range(168)) * INTERVAL 1 HOUR AS hour_start
    FROM (SELECT DISTINCT site FROM cameras WHERE site IS NOT NULL)
)
SELECT week.site, hour_start, coalesce(now.frames, 0) AS actual,
       coalesce(earlier.frames, 0) AS last_week
FROM week
LEFT JOIN counts AS now ON now.site = week.site AND now.hour = hour_start
LEFT JOIN counts AS earlier
    ON earlier.site = week.site AND earlier.hour = hour_start - INTERVAL 168 HOUR
