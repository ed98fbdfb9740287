WITH v AS (
  SELECT id_deal, count(*) AS n
  FROM deals WHERE id_deal IS NOT NULL
  GROUP BY symbol, system, moment, id_deal, price_deal, volume, open_pos, direction
)
SELECT id_deal, sum(n)::BIGINT AS n_rows, count(*) AS n_versions FROM v GROUP BY id_deal HAVING sum(n) >= 2
