SELECT trim(symbol) AS symbol, moment, id_deal, price_deal, max(price_deal) OVER last AS high, min(price_deal) OVER last AS low
FROM deals WHERE symbol IS NOT NULL AND moment IS NOT NULL
WINDOW last AS (PARTITION BY trim(symbol) ORDER BY moment RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND CURRENT ROW)
