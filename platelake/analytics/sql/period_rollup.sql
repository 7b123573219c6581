SELECT period, date_trunc(period, event_time)::DATE AS period_start, dimension, label,
       count(*) AS detections, count(DISTINCT (source, frame_id, event_time)) AS frames
FROM (
    SELECT source, frame_id, event_time, period,
           unnest(['bodyStyle', 'color', 'make', 'country']) AS dimension,
           unnest([body_style, color, make, country_name]) AS label
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM detections)
)
WHERE event_time IS NOT NULL
GROUP BY ALL
