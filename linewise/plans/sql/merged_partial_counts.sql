-- One total per exact word over lines with a whole-number count.
WITH p AS (
  SELECT substr(line, 1, strpos(line, chr(9)) - 1) AS word,
         trim(substr(line, strpos(line, chr(9)) + 1)) AS value
  FROM count_lines WHERE strpos(line, chr(9)) > 0
)
SELECT word, sum(CAST(value AS BIGINT))::BIGINT AS total, count(*)::BIGINT AS lines
FROM p WHERE regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
GROUP BY word
