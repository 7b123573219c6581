SELECT car_id, plateWarpedBox_id AS plate_id,
       CASE WHEN car_id IS NULL THEN 'plate_only' WHEN plate_id IS NULL THEN 'car_only'
            ELSE 'both' END AS found_in,
       plateText, make_timestamp(epoch_us(createDateTime)) AS createDateTime,
       color, bodyStyle, make, countryName, globalConfidencev1
FROM (SELECT DISTINCT * FROM lake_car)
FULL JOIN (SELECT DISTINCT * FROM lake_plate) USING (plateText, createDateTime)
