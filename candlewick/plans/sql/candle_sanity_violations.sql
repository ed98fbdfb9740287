SELECT symbol, moment, open, high, low, close FROM stored_candles
WHERE coalesce(low > high, false)
   OR (open IS NOT NULL AND (open < low OR open > high))
   OR (close IS NOT NULL AND (close < low OR close > high))
