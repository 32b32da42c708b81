-- Occurrences of each pair of adjacent lower-cased tokens within a line.
WITH l AS (
  SELECT [lower(replace(t, 'İ', 'i̇')) FOR t IN regexp_extract_all(line, '[^ \t\n\r\f]+')] AS toks
  FROM corpus_lines
)
SELECT toks[i] AS first_word, toks[i + 1] AS second_word, count(*)::BIGINT AS count
FROM l, range(1, len(toks)) r(i)
GROUP BY 1, 2
