-- Corpus word counts as (count, word) ascending by count then word.
WITH t AS (
  SELECT lower(replace(unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')), 'İ', 'i̇')) AS word
  FROM corpus_lines
)
SELECT count(*)::BIGINT AS count, word FROM t GROUP BY word ORDER BY count, word COLLATE "binary"
