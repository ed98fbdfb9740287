SELECT symbol, moment, id_deal,
       CAST(CAST(moment AS DATE) AS TIMESTAMP)
       + to_milliseconds((epoch_us(moment) - epoch_us(CAST(CAST(moment AS DATE) AS TIMESTAMP))) // 1000 // 300000 * 300000) AS bucket
FROM deals WHERE moment IS NOT NULL
