SELECT plate_text, min(event_time) AS first_seen, max(event_time) AS last_seen,
       first(source ORDER BY event_time DESC, source) AS last_source, count(*) AS sightings,
       min(load_no) AS first_load, max(load_no) AS last_load
FROM (
    SELECT *, CASE WHEN received_at < '2024-12-01' THEN 1
                   WHEN received_at < '2025-01-01' THEN 2 ELSE 3 END AS load_no
    FROM sightings
)
GROUP BY plate_text
