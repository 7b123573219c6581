SELECT month_start, country_code,
       row_number() OVER (
           PARTITION BY month_start, country_code ORDER BY plates DESC, make, model
       )::INT AS rank,
       make, model, plates
FROM (
    SELECT date_trunc('month', event_time)::DATE AS month_start, country_code, make, model,
           count(DISTINCT plate_text) AS plates
    FROM sightings WHERE make IS NOT NULL AND model IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 5
