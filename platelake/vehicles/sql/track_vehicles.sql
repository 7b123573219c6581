WITH RECURSIVE observations AS MATERIALIZED (
    SELECT *, (x2 - x1) * (y2 - y1) AS area,
           row_number() OVER (ORDER BY event_time, x1, y1, x2, y2, source) AS id
    FROM (
        SELECT DISTINCT source, event_time,
               plate.car.warpedBox[1] AS x1, plate.car.warpedBox[2] AS y1,
               plate.car.warpedBox[5] AS x2, plate.car.warpedBox[6] AS y2
        FROM detections
    )
    WHERE event_time IS NOT NULL AND x2 > x1 AND y2 > y1
),
links AS (
    SELECT a.id AS one, b.id AS other,
           greatest(least(a.x2, b.x2) - greatest(a.x1, b.x1), 0)
           * greatest(least(a.y2, b.y2) - greatest(a.y1, b.y1), 0) AS shared
    FROM observations AS a JOIN observations AS b
        ON a.source = b.source AND abs(epoch_us(a.event_time) - epoch_us(b.event_time)) <= 1000000
    WHERE 2 * shared >= a.area + b.area - shared
),
reachable(id, member) AS (
    SELECT id, id FROM observations
    UNION
    SELECT id, other FROM reachable JOIN links ON member = one
),
tracks AS (
    SELECT reachable.id, max(event_time) AS end_time, count(*) AS observations
    FROM reachable JOIN observations ON observations.id = member
    GROUP BY reachable.id
    HAVING min(member) = reachable.id
)
SELECT source, event_time AS start_time, x1 AS start_left, y1 AS start_top, x2 AS start_right,
       y2 AS start_bottom, end_time, tracks.observations
FROM tracks JOIN observations USING (id)
