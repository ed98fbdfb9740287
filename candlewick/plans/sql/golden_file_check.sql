WITH n AS (
  SELECT run_id, set_name, file_name, regexp_replace(line, '[ \t\r]', '', 'g') AS norm,
         row_number() OVER (PARTITION BY run_id, set_name, file_name ORDER BY line_no) AS pos
  FROM candle_lines WHERE set_name IN ('expected', 'actual')
), e AS (SELECT * FROM n WHERE set_name = 'expected'), a AS (SELECT * FROM n WHERE set_name = 'actual'),
j AS (
  SELECT coalesce(e.run_id, a.run_id) AS run_id, coalesce(e.file_name, a.file_name) AS file_name,
         e.norm AS en, a.norm AS an
  FROM e FULL OUTER JOIN a ON e.run_id = a.run_id AND e.file_name = a.file_name AND e.pos = a.pos
)
SELECT run_id, file_name,
       CASE WHEN count(an) = 0 THEN 'missing' WHEN count(en) = 0 THEN 'extra'
            WHEN count(*) FILTER (WHERE en IS NULL OR an IS NULL OR en <> an) = 0 THEN 'same' ELSE 'differ' END AS verdict
FROM j GROUP BY run_id, file_name
