WITH n AS (
  SELECT run_id, set_name, regexp_replace(line, '[ \t\r]', '', 'g') AS norm FROM candle_lines
), k AS (
  SELECT run_id, set_name, norm, string_split(norm, ',')[1] AS symbol,
         CASE WHEN len(string_split(norm, ',')) >= 2 THEN string_split(norm, ',')[2] END AS moment
  FROM n WHERE norm <> ''
), per_line AS (
  SELECT run_id, symbol, moment, norm,
         count(*) FILTER (WHERE set_name = 'expected') AS e, count(*) FILTER (WHERE set_name = 'actual') AS a
  FROM k GROUP BY run_id, symbol, moment, norm
), per_key AS (
  SELECT run_id, symbol, moment, sum(e) AS ne, sum(a) AS na, bool_or(e <> a) AS differs
  FROM per_line GROUP BY run_id, symbol, moment
)
SELECT run_id, symbol, moment,
       CASE WHEN na = 0 THEN 'missing' WHEN ne = 0 THEN 'extra' ELSE 'changed' END AS status
FROM per_key WHERE differs
