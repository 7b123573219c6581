SELECT grouping(body_style, color, make)::INT AS level, body_style, color, make,
       count(*) AS detections, count(DISTINCT nullif(plate_text, '')) AS distinct_plates
FROM detections
GROUP BY CUBE (body_style, color, make)
HAVING count(*) > 0
