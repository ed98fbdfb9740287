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
), h AS (
  SELECT * FROM p
  WHERE n_fields = 8 AND symbol IS NOT NULL AND moment IS NOT NULL AND id_deal IS NOT NULL AND price_deal IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_deal ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
)
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, moment) AS moment,
       quantile_cont(CAST(price_deal AS DOUBLE), 0.25) AS lower, quantile_cont(CAST(price_deal AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(price_deal AS DOUBLE), 0.75) AS upper, count(*) AS n_deals
FROM h
WHERE moment >= TIMESTAMP '2023-01-01' AND moment < TIMESTAMP '2024-01-01'
  AND hour(moment) * 60 + minute(moment) >= 600 AND hour(moment) * 60 + minute(moment) < 1080
GROUP BY ALL
