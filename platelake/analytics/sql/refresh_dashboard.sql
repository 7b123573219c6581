SELECT period, date_trunc(period, event_time)::DATE AS period_start, dimension, label,
       count(*) AS detections, count(DISTINCT (source, frame_id, event_time)) AS frames, refreshed
FROM (
    SELECT source, frame_id, event_time, received_at, period,
           date_trunc(period, event_time)
               BETWEEN date_trunc(period, DATE '2025-01-02') AND DATE '2025-01-07' AS refreshed,
           unnest(['bodyStyle', 'color', 'make', 'country']) AS dimension,
           unnest([body_style, color, make, country_name]) AS label
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM detections)
)
WHERE event_time IS NOT NULL AND (refreshed OR received_at < DATE '2025-01-02')
GROUP BY ALL
