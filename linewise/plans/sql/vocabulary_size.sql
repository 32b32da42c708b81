-- Lines, blank lines, token occurrences and distinct lower-cased tokens.
WITH l AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM corpus_lines
), w AS (
  SELECT DISTINCT lower(replace(unnest(toks), 'İ', 'i̇')) AS word FROM l
)
SELECT (SELECT count(*) FROM l)::BIGINT AS lines,
       (SELECT count(*) FROM l WHERE len(toks) = 0)::BIGINT AS blank_lines,
       (SELECT coalesce(sum(len(toks)), 0) FROM l)::BIGINT AS tokens,
       (SELECT count(*) FROM w)::BIGINT AS distinct_words
