-- Occurrences of each lower-cased token (runs of characters other than
-- space, tab, LF, CR and form feed). U+0130 lower-cases to i + U+0307.
WITH t AS (
  SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS tok FROM corpus_lines
)
SELECT lower(replace(tok, 'İ', 'i̇')) AS word, count(*)::BIGINT AS count
FROM t GROUP BY 1
