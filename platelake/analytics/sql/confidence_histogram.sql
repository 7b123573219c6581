SELECT measure,
       CASE WHEN value < 0 THEN -5 WHEN value > 100 THEN 100 WHEN value = 100 THEN 95
            ELSE floor(value / 5) * 5 END::INT AS bucket,
       count(*) AS detections, count(*) / (SELECT count(*) FROM detections) AS share
FROM (
    SELECT unnest(['plate', 'car', 'bodyStyle', 'color', 'makeModelYear', 'country']) AS measure,
           unnest([plate_confidence, plate.car.confidence, plate.car.bodyStyle[1].confidence,
                   plate.car.color[1].confidence, plate.car.makeModelYear[1].confidence,
                   plate.country[1].confidence]) AS value
    FROM detections
)
GROUP BY measure, bucket
