WITH marked AS (
    SELECT *, received_at - lag(received_at) OVER in_time > INTERVAL 24 HOUR AS opens
    FROM (
        SELECT source, event_time, received_at,
               CASE WHEN event_time > received_at + INTERVAL 1 HOUR THEN 'ahead'
                    WHEN event_time < received_at - INTERVAL 30 DAY THEN 'behind' END AS direction
        FROM frames
    )
    WHERE direction IS NOT NULL
    WINDOW in_time AS (PARTITION BY source, direction ORDER BY received_at)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER in_time AS spell
    FROM marked WINDOW in_time AS (PARTITION BY source, direction ORDER BY received_at)
)
SELECT source, direction, min(received_at) AS first_received, max(received_at) AS last_received,
       count(*) AS frames, min(event_time) AS earliest_logged, max(event_time) AS latest_logged
FROM numbered
GROUP BY source, direction, spell
