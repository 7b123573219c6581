WITH weeks AS (
    SELECT plate_text, date_trunc('week', event_time)::DATE AS week,
           min(week) OVER (PARTITION BY plate_text) AS cohort_week
    FROM sightings
),
cohorts AS (SELECT cohort_week, count(DISTINCT plate_text) AS cohort_size FROM weeks GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later,
       count(DISTINCT plate_text) AS plates, cohort_size, plates / cohort_size AS share
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_size
