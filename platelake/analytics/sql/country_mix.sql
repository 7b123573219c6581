WITH counts AS (
    SELECT site, date_trunc('week', event_time)::DATE AS week_start, country_code,
           count(*) AS detections
    FROM detections LEFT JOIN cameras USING (source) WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT *, detections / sum(detections) OVER (PARTITION BY site, week_start) AS share, (
           SELECT sum(if(country_code IS NOT DISTINCT FROM now.country_code, detections, 0))
                  / sum(detections)
           FROM counts WHERE site IS NOT DISTINCT FROM now.site AND week_start = now.week_start - 7
       ) AS previous_share
FROM counts AS now
