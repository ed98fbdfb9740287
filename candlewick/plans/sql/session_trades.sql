SELECT symbol, system, moment, id_deal, price_deal, volume, open_pos, direction
FROM deals
WHERE moment >= TIMESTAMP '2023-01-01' AND moment < TIMESTAMP '2024-01-01'
  AND hour(moment) * 60 + minute(moment) >= 600 AND hour(moment) * 60 + minute(moment) < 1080
