WITH l AS (
  SELECT file_name, line_no, line,
         CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM deal_lines WHERE line_no > 1
), f AS (
  SELECT *, string_split(text, ',') AS parts FROM l WHERE text <> ''
), p AS (
  SELECT file_name, line_no, line, len(parts) AS n_fields,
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
), t AS (SELECT symbol, moment, id_deal, price_deal FROM p
  WHERE moment >= TIMESTAMP '2023-01-01' AND moment < TIMESTAMP '2024-01-01'
    AND hour(moment) * 60 + minute(moment) >= 600 AND hour(moment) * 60 + minute(moment) < 1080),
b AS (
  SELECT *, CAST(CAST(moment AS DATE) AS TIMESTAMP)
         + to_milliseconds((epoch_us(moment) - epoch_us(CAST(CAST(moment AS DATE) AS TIMESTAMP))) // 1000 // 300000 * 300000) AS bucket
  FROM t
), c AS (
  SELECT symbol, bucket AS moment,
         first(price_deal ORDER BY moment, id_deal NULLS FIRST, price_deal NULLS FIRST) AS open,
         max(price_deal) AS high,
         min(price_deal) AS low,
         last(price_deal ORDER BY moment, id_deal NULLS FIRST, price_deal NULLS FIRST) AS close
  FROM b GROUP BY symbol, bucket
)
SELECT trim(symbol) AS symbol, strftime(moment, '%Y%m%d%H%M%S%g') AS moment,
       CAST(round(open, 1) AS DECIMAL(13,1)) AS open, CAST(round(high, 1) AS DECIMAL(13,1)) AS high,
       CAST(round(low, 1) AS DECIMAL(13,1)) AS low, CAST(round(close, 1) AS DECIMAL(13,1)) AS close
FROM c WHERE symbol IS NOT NULL
