-- Occurrences of each lower-cased token per file.
WITH t AS (
  SELECT file_name,
         lower(replace(unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')), 'İ', 'i̇')) AS word
  FROM corpus_lines
)
SELECT file_name, word, count(*)::BIGINT AS count FROM t GROUP BY 1, 2
