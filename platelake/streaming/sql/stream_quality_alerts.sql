WITH arrivals AS (
    SELECT source, received_at,
           bool_and(coalesce(plate_text, '') = '' OR coalesce(plate_confidence < 75, true)) AS poor
    FROM detections GROUP BY ALL
),
numbered AS (
    SELECT *, count(*) FILTER (NOT poor) OVER in_time AS run, lead(received_at) OVER in_time AS next
    FROM arrivals WINDOW in_time AS (PARTITION BY source ORDER BY received_at)
)
SELECT source, min(received_at) AS run_start,
       list(received_at ORDER BY received_at)[3] AS raised_at,
       max(received_at) AS run_end, count(*) AS arrivals,
       last(next ORDER BY received_at) AS recovered_at
FROM numbered
WHERE poor
GROUP BY source, run
HAVING count(*) >= 3
