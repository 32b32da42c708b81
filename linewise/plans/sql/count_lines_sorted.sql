-- Every accepted word-count line as (count, word), ascending, not merged.
WITH p AS (
  SELECT file_name, byte_offset, substr(line, 1, strpos(line, chr(9)) - 1) AS word,
         trim(substr(line, strpos(line, chr(9)) + 1)) AS value
  FROM count_lines WHERE strpos(line, chr(9)) > 0
)
SELECT CAST(value AS BIGINT) AS count, word
FROM p WHERE regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
ORDER BY count, word COLLATE "binary", file_name, byte_offset
