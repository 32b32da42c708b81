-- Per file, the 30 greatest distinct word counts with the greatest word of each.
WITH t AS (
  SELECT file_name,
         lower(replace(unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')), 'İ', 'i̇')) AS word
  FROM corpus_lines
), c AS (SELECT file_name, word, count(*)::BIGINT AS count FROM t GROUP BY 1, 2),
d AS (SELECT file_name, count, max(word COLLATE "binary") AS word FROM c GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY count DESC) AS rank FROM d)
SELECT file_name, rank::INTEGER AS rank, count, word FROM r WHERE rank <= 30
