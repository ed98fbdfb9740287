WITH t AS (
  SELECT symbol AS symbol, moment AS moment, id_deal AS id_deal, CAST(price_deal AS DECIMAL(15,4)) AS price_deal
  FROM deals
  WHERE moment >= TIMESTAMP '2023-01-01' AND moment < TIMESTAMP '2024-01-01'
    AND hour(moment) * 60 + minute(moment) >= 0 AND hour(moment) * 60 + minute(moment) < 1439
), b AS (
  SELECT *, CAST(CAST(moment AS DATE) AS TIMESTAMP)
         + to_milliseconds((epoch_us(moment) - epoch_us(CAST(CAST(moment AS DATE) AS TIMESTAMP))) // 1000 // 3600000 * 3600000) AS bucket
  FROM t
), c AS (
  SELECT symbol, bucket AS moment,
         first(price_deal ORDER BY moment, id_deal NULLS FIRST, price_deal NULLS FIRST) AS open,
         max(price_deal) AS high,
         min(price_deal) AS low,
         last(price_deal ORDER BY moment, id_deal NULLS FIRST, price_deal NULLS FIRST) AS close
  FROM b GROUP BY symbol, bucket
)
SELECT symbol, moment, open, high, low, close FROM c
