WITH old_days AS (
    SELECT event_date, count(*) AS row_count, count(Name) AS named_rows,
           sum(Confidence) AS confidence_sum
    FROM stored_rows WHERE table_name = 'color' GROUP BY ALL
),
new_days AS (
    SELECT event_time::DATE AS event_date, count(*) AS row_count, count(color) AS named_rows,
           sum(plate.car.color[1].confidence) AS confidence_sum
    FROM detections GROUP BY ALL
)
SELECT event_date,
       CASE WHEN count(*) OVER same_day = 2 THEN 'replaced' WHEN is_new THEN 'added' ELSE 'kept' END
           AS action,
       row_count, named_rows, confidence_sum
FROM (SELECT *, false AS is_new FROM old_days UNION ALL SELECT *, true FROM new_days)
WINDOW same_day AS (PARTITION BY event_date)
QUALIFY is_new = bool_or(is_new) OVER same_day
