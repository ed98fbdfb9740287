WITH t AS (
  SELECT symbol, moment, id_deal, price_deal,
         CAST(CAST(moment AS DATE) AS TIMESTAMP)
         + to_milliseconds((epoch_us(moment) - epoch_us(CAST(CAST(moment AS DATE) AS TIMESTAMP))) // 1000 // 300000 * 300000) AS bucket
  FROM deals
  WHERE moment >= TIMESTAMP '2023-01-01' AND moment < TIMESTAMP '2024-01-01'
    AND hour(moment) * 60 + minute(moment) >= 600 AND hour(moment) * 60 + minute(moment) < 1080
)
SELECT symbol, moment, id_deal, price_deal, bucket,
       last(price_deal ORDER BY moment, id_deal NULLS FIRST, price_deal NULLS FIRST)
         OVER (PARTITION BY symbol, bucket) AS close
FROM t
