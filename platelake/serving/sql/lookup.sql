SELECT * REPLACE (make_timestamp(epoch_us(createDateTime)) AS createDateTime)
FROM lake_plate
WHERE plateText = 'QX417QA' AND countryName = 'Valdrenia'
ORDER BY plateWarpedBox_id
LIMIT 20
