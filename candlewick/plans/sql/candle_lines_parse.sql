WITH n AS (
  SELECT run_id, set_name, file_name, line_no, regexp_replace(line, '[ \t\r]', '', 'g') AS norm FROM candle_lines
), p AS (SELECT *, string_split(norm, ',') AS parts FROM n WHERE norm <> '')
SELECT run_id, set_name, file_name, line_no,
       nullif(parts[1], '') AS symbol, nullif(parts[2], '') AS moment,
       CASE WHEN regexp_full_match(parts[3], '-?[0-9]+(\.[0-9])?') THEN TRY_CAST(parts[3] AS DECIMAL(13,1)) END AS open,
       CASE WHEN regexp_full_match(parts[4], '-?[0-9]+(\.[0-9])?') THEN TRY_CAST(parts[4] AS DECIMAL(13,1)) END AS high,
       CASE WHEN regexp_full_match(parts[5], '-?[0-9]+(\.[0-9])?') THEN TRY_CAST(parts[5] AS DECIMAL(13,1)) END AS low,
       CASE WHEN regexp_full_match(parts[6], '-?[0-9]+(\.[0-9])?') THEN TRY_CAST(parts[6] AS DECIMAL(13,1)) END AS close
FROM p
