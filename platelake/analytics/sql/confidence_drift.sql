WITH reads AS (
    SELECT source, date_trunc('week', event_time)::DATE AS week_start, plate_confidence AS value
    FROM detections WHERE event_time IS NOT NULL AND plate_confidence BETWEEN 0 AND 100
),
shares AS (
    SELECT *,
           count(*) FILTER (is_now) OVER up_to / nullif(count(*) FILTER (is_now) OVER week, 0)
           - count(*) FILTER (NOT is_now) OVER up_to
             / nullif(count(*) FILTER (NOT is_now) OVER week, 0) AS gap
    FROM (
        SELECT *, true AS is_now FROM reads
        UNION ALL SELECT source, week_start + 7, value, false FROM reads
    )
    WINDOW week AS (PARTITION BY source, week_start), up_to AS (week ORDER BY value)
)
SELECT source, week_start, count(*) FILTER (is_now) AS detections,
       avg(value) FILTER (is_now) AS mean_confidence,
       avg(value) FILTER (NOT is_now) AS previous_mean, max(abs(gap)) AS distance
FROM shares
GROUP BY source, week_start
HAVING bool_or(is_now)
