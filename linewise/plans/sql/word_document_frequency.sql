-- Per token: files containing it and total occurrences.
WITH t AS (
  SELECT file_name,
         lower(replace(unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')), 'İ', 'i̇')) AS word
  FROM corpus_lines
)
SELECT word, count(DISTINCT file_name)::BIGINT AS files, count(*)::BIGINT AS count
FROM t GROUP BY word
