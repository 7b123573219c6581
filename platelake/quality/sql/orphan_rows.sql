SELECT car_id, frame_id, bodyStyle, plateText,
       make_timestamp(epoch_us(car.createDateTime)) AS createDateTime,
       EXISTS (
           FROM lake_body_style AS style
           WHERE Name IS NOT DISTINCT FROM bodyStyle
             AND style.createDateTime IS NOT DISTINCT FROM car.createDateTime
       ) AS only_by_null
FROM lake_car AS car
WHERE NOT EXISTS (
    FROM lake_body_style AS style
    WHERE Name = bodyStyle AND style.createDateTime = car.createDateTime
)
