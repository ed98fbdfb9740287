WITH l AS (
  SELECT file_name, line_no, line, landed_at,
         CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM deal_lines WHERE line_no > 1
), f AS (
  SELECT *, string_split(text, ',') AS parts FROM l WHERE text <> ''
), p AS (
  SELECT file_name, line_no, landed_at, line, len(parts) AS n_fields,
         nullif(parts[1], '') AS symbol,
         nullif(parts[2], '') AS system,
         CASE WHEN regexp_full_match(parts[3], '[0-9]{10}[0-5][0-9][0-5][0-9][0-9]{3}')
              THEN try_strptime(parts[3], '%Y%m%d%H%M%S%g') END AS moment,
         CASE WHEN regexp_full_match(parts[4], '[+-]?[0-9]+') THEN TRY_CAST(parts[4] AS BIGINT) END AS id_deal,
         CASE WHEN regexp_full_match(parts[5], '[+-]?[0-9]+(\.[0-9]{1,4})?') THEN TRY_CAST(parts[5] AS DECIMAL(15,4)) END AS price_deal,
         CASE WHEN regexp_full_match(parts[6], '[+-]?[0-9]+') THEN TRY_CAST(parts[6] AS INTEGER) END AS volume,
         CASE WHEN regexp_full_match(parts[7], '[+-]?[0-9]+') THEN TRY_CAST(parts[7] AS INTEGER) END AS open_pos,
         nullif(parts[8], '') AS direction
  FROM f
), t AS (
  SELECT symbol, moment, id_deal, price_deal, CAST(landed_at AS DATE) AS landed,
         CAST(CAST(moment AS DATE) AS TIMESTAMP) + to_milliseconds((epoch_us(moment) - epoch_us(CAST(CAST(moment AS DATE) AS TIMESTAMP))) // 1000 // 300000 * 300000) AS bucket
  FROM p
  WHERE moment >= TIMESTAMP '2023-01-01' AND moment < TIMESTAMP '2024-01-01'
    AND hour(moment) * 60 + minute(moment) >= 600 AND hour(moment) * 60 + minute(moment) < 1080
), c AS (
  SELECT d.symbol, d.bucket, d.landed,
         first(t.price_deal ORDER BY t.moment, t.id_deal NULLS FIRST, t.price_deal NULLS FIRST) AS open, max(t.price_deal) AS high,
         min(t.price_deal) AS low, last(t.price_deal ORDER BY t.moment, t.id_deal NULLS FIRST, t.price_deal NULLS FIRST) AS close
  FROM (SELECT DISTINCT symbol, bucket, landed FROM t) d
  JOIN t ON t.symbol IS NOT DISTINCT FROM d.symbol AND t.bucket = d.bucket AND t.landed <= d.landed
  GROUP BY ALL
), v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bucket ORDER BY landed) AS n,
           lag([open, high, low, close]) OVER (PARTITION BY symbol, bucket ORDER BY landed) AS before FROM c
  ) WHERE n = 1 OR [open, high, low, close] IS DISTINCT FROM before
)
SELECT symbol, bucket AS moment, landed AS known_from, lead(landed) OVER (PARTITION BY symbol, bucket ORDER BY landed) AS known_to, open, high, low, close FROM v
