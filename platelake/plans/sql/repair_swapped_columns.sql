WITH makes AS (SELECT make FROM lake_make_model_year WHERE make IS NOT NULL),
judged AS (
    SELECT *, coalesce(
               plateText IN (FROM makes) AND (make IS NULL OR make NOT IN (FROM makes))
               OR plateText IS NULL AND make IS NOT NULL AND make NOT IN (FROM makes), false
           ) AS repaired
    FROM stored_rows WHERE table_name = 'car'
)
SELECT car_id, createDateTime, if(repaired, judged.make, judged.plateText) AS plateText,
       if(repaired, judged.plateText, judged.make) AS make, repaired
FROM judged
