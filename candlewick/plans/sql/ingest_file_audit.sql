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
)
, q AS (SELECT file_name, line_no, moment,
               n_fields <> 8 OR symbol IS NULL OR moment IS NULL OR id_deal IS NULL OR price_deal IS NULL AS bad,
               CAST(moment AS DATE) < TRY_CAST(try_strptime(nullif(regexp_extract(file_name, 'trades_[^0-9]*?([0-9]{8})', 1), ''), '%Y%m%d') AS DATE) AS late FROM p),
files AS (SELECT file_name, min(landed_at) AS landed_at, count(*) AS n_lines FROM deal_lines GROUP BY file_name)
SELECT f.file_name, f.landed_at, f.n_lines, count(q.line_no) AS n_trades,
       count(q.line_no) FILTER (WHERE q.bad) AS n_quarantined,
       count(q.line_no) FILTER (WHERE q.late) AS n_late,
       min(q.moment) AS first_moment, max(q.moment) AS last_moment
FROM files f LEFT JOIN q ON q.file_name = f.file_name
GROUP BY f.file_name, f.landed_at, f.n_lines
