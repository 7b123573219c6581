SELECT source, lane, count(*) AS detections,
       list(kmh ORDER BY kmh)[ceil(count(*) * 0.5)::BIGINT] AS median_kmh,
       list(kmh ORDER BY kmh)[ceil(count(*) * 0.85)::BIGINT] AS p85_kmh, max(kmh) AS max_kmh,
       count(*) FILTER (kmh NOT BETWEEN 0 AND 500) AS implausible
FROM (
    SELECT source, plate.lane AS lane, floor(plate.car.speed * 10 + 0.5) / 10 AS kmh
    FROM (SELECT source, unnest(plates) AS plate FROM frame_logs_v2)
    WHERE plate.car.speed IS NOT NULL
)
GROUP BY source, lane
