WITH boxes AS (
    SELECT source, plate.warpedBox AS p, plate.car.warpedBox AS c,
           abs((p[5] - p[1]) * (p[6] - p[2])) AS plate_area,
           abs((c[5] - c[1]) * (c[6] - c[2])) AS car_area,
           plate_area > 0 AND car_area > 0 AS has_area,
           (p[1] + p[5]) / 2 BETWEEN least(c[1], c[5]) AND greatest(c[1], c[5])
           AND (p[2] + p[6]) / 2 BETWEEN least(c[2], c[6]) AND greatest(c[2], c[6]) AS inside
    FROM detections
)
SELECT source, count(*) AS measured, count(*) FILTER (NOT has_area) AS flat,
       count(*) FILTER (has_area AND NOT inside) AS outside,
       avg(plate_area) FILTER (has_area) AS mean_plate_area,
       avg(car_area) FILTER (has_area) AS mean_car_area
FROM boxes
WHERE plate_area IS NOT NULL AND car_area IS NOT NULL
GROUP BY source
