SELECT plate_text, source, event_time, first_asked AS watched_since,
       min(received_at) AS first_received
FROM sightings JOIN requested_plates USING (plate_text)
WHERE received_at >= first_asked
GROUP BY ALL
