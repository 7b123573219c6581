SELECT * REPLACE (make_timestamp(epoch_us(createDateTime)) AS createDateTime)
FROM lake_make_model_year
ORDER BY makeModelYear_id
LIMIT 100
