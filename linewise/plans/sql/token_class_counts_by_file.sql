-- Per file with tokens: occurrences with and without a special character.
WITH t AS (
  SELECT file_name,
         lower(replace(unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')), 'İ', 'i̇')) AS w
  FROM corpus_lines
)
SELECT file_name,
       sum(CASE WHEN regexp_matches(w, '[^a-zA-Z0-9]') THEN 1 ELSE 0 END)::BIGINT
         AS with_special_character,
       sum(CASE WHEN regexp_matches(w, '[^a-zA-Z0-9]') THEN 0 ELSE 1 END)::BIGINT
         AS without_special_character
FROM t GROUP BY file_name
