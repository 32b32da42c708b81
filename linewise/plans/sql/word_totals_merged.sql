-- Existing word-count totals plus new corpus counts, per exact word.
WITH p AS (
  SELECT substr(line, 1, strpos(line, chr(9)) - 1) AS word,
         trim(substr(line, strpos(line, chr(9)) + 1)) AS value
  FROM count_lines WHERE strpos(line, chr(9)) > 0
), old AS (
  SELECT word, sum(CAST(value AS BIGINT)) AS c FROM p
  WHERE regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
  GROUP BY word
), t AS (
  SELECT lower(replace(unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')), 'İ', 'i̇')) AS word
  FROM corpus_lines
), new AS (SELECT word, count(*) AS c FROM t GROUP BY word)
SELECT coalesce(old.word, new.word) AS word,
       (coalesce(old.c, 0) + coalesce(new.c, 0))::BIGINT AS count
FROM old FULL OUTER JOIN new ON old.word = new.word
