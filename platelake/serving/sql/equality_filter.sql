SELECT * REPLACE (make_timestamp(epoch_us(createDateTime)) AS createDateTime)
FROM lake_color
WHERE Name = 'white'
