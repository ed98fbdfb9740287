WITH t AS (
  SELECT trim(symbol) AS symbol, moment AS moment, id_deal AS id_deal, CAST(price_deal AS DECIMAL(15,4)) AS price_deal
  FROM deals
  WHERE moment >= TIMESTAMP '2023-01-01' AND moment < TIMESTAMP '2024-01-01'
    AND hour(moment) * 60 + minute(moment) >= 600 AND hour(moment) * 60 + minute(moment) < 1080
), b AS (
  SELECT *, CAST(CAST(moment AS DATE) AS TIMESTAMP)
         + to_milliseconds((epoch_us(moment) - epoch_us(CAST(CAST(moment AS DATE) AS TIMESTAMP))) // 1000 // 86400000 * 86400000) AS bucket
  FROM t
), c AS (
  SELECT symbol, bucket AS moment,
         first(price_deal ORDER BY moment, id_deal NULLS FIRST, price_deal NULLS FIRST) AS open,
         max(price_deal) AS high,
         min(price_deal) AS low,
         last(price_deal ORDER BY moment, id_deal NULLS FIRST, price_deal NULLS FIRST) AS close
  FROM b GROUP BY symbol, bucket
), d AS (
  SELECT symbol, moment, close FROM c WHERE symbol IS NOT NULL AND close IS NOT NULL
), p AS (
  SELECT a.symbol AS symbol_a, b.symbol AS symbol_b,
         a.close - lag(a.close) OVER (PARTITION BY a.symbol, b.symbol ORDER BY a.moment) AS x,
         b.close - lag(b.close) OVER (PARTITION BY a.symbol, b.symbol ORDER BY a.moment) AS y
  FROM d a JOIN d b ON a.moment = b.moment AND a.symbol < b.symbol
), r AS (
  SELECT symbol_a, symbol_b, count(x) AS n_changes,
         CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(CAST(x AS DOUBLE), CAST(y AS DOUBLE)) END AS correlation
  FROM p GROUP BY ALL
)
SELECT symbol_a, symbol_b, n_changes, CASE WHEN abs(correlation) < 0.000001 THEN 0 ELSE correlation END AS correlation
FROM r WHERE n_changes >= 2
