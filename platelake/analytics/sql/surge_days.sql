WITH daily AS (
    SELECT site, received_at::DATE AS arrival_date, count(*) AS frames
    FROM frames LEFT JOIN cameras USING (source) GROUP BY ALL
)
SELECT today.site, today.arrival_date, today.frames,
       median(coalesce(earlier.frames, 0))::BIGINT AS baseline,
       today.frames / nullif(baseline, 0) AS ratio,
       baseline > 0 AND today.frames >= 2 * baseline AS surge
FROM (SELECT *, unnest(range(1, 8))::INT AS days_back FROM daily) AS today
LEFT JOIN daily AS earlier
    ON earlier.site IS NOT DISTINCT FROM today.site
   AND earlier.arrival_date = today.arrival_date - days_back
GROUP BY today.site, today.arrival_date, today.frames
