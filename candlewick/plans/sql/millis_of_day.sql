SELECT symbol, moment, id_deal,
       (epoch_us(moment) - epoch_us(CAST(CAST(moment AS DATE) AS TIMESTAMP))) // 1000 AS millis_of_day
FROM deals WHERE moment IS NOT NULL
