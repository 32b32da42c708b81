-- The 100 most frequent tokens, ties by word in byte order.
WITH t AS (
  SELECT lower(replace(unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')), 'İ', 'i̇')) AS word
  FROM corpus_lines
), c AS (SELECT word, count(*)::BIGINT AS count FROM t GROUP BY 1)
SELECT (row_number() OVER (ORDER BY count DESC, word COLLATE "binary"))::INTEGER AS rank,
       word, count
FROM c ORDER BY count DESC, word COLLATE "binary" LIMIT 100
