WITH silent AS (
    SELECT source, site, day, day - row_number() OVER (PARTITION BY source ORDER BY day)::INT AS run
    FROM (SELECT source, site, DATE '2024-11-18' + unnest(range(56))::INT AS day FROM cameras)
    ANTI JOIN (SELECT source, event_time::DATE AS day FROM frames) USING (source, day)
)
SELECT source, site, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days,
       max(day) = '2025-01-12' AS ongoing
FROM silent
GROUP BY source, site, run
