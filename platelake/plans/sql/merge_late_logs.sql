SELECT plate_text AS plateText, color, body_style AS bodyStyle, make, event_time AS createDateTime,
       min(CASE WHEN received_at < '2024-12-01' THEN 1
                WHEN received_at < '2025-01-01' THEN 2 ELSE 3 END) AS load_no
FROM detections
GROUP BY ALL
