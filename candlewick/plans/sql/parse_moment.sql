WITH l AS (
  SELECT file_name, line_no,
         CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM deal_lines WHERE line_no > 1
), f AS (SELECT file_name, line_no, nullif(string_split(text, ',')[3], '') AS moment_text FROM l WHERE text <> '')
SELECT file_name, line_no, moment_text,
       CASE WHEN regexp_full_match(moment_text, '[0-9]{10}[0-5][0-9][0-5][0-9][0-9]{3}')
            THEN try_strptime(moment_text, '%Y%m%d%H%M%S%g') END AS moment
FROM f
