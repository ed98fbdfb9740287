SELECT concat_ws(',',
         coalesce(symbol, ''), coalesce(system, ''),
         coalesce(strftime(moment, '%Y%m%d%H%M%S%g'), ''),
         coalesce(CAST(id_deal AS VARCHAR), ''),
         coalesce(CAST(price_deal AS VARCHAR), ''),
         coalesce(CAST(volume AS VARCHAR), ''), coalesce(CAST(open_pos AS VARCHAR), ''),
         coalesce(direction, '')) AS line
FROM deals
