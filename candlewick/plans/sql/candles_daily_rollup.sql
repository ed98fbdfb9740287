SELECT symbol, substr(moment, 1, 8) || '000000000' AS moment,
       first(open ORDER BY moment, open NULLS FIRST) AS open,
       max(high) AS high, min(low) AS low,
       last(close ORDER BY moment, close NULLS FIRST) AS close
FROM stored_candles GROUP BY symbol, substr(moment, 1, 8)
