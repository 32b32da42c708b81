-- Token occurrences with and without a character other than ASCII letters and digits.
WITH t AS (
  SELECT lower(replace(unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')), 'İ', 'i̇')) AS w
  FROM corpus_lines
)
SELECT coalesce(sum(CASE WHEN regexp_matches(w, '[^a-zA-Z0-9]') THEN 1 ELSE 0 END), 0)::BIGINT
         AS with_special_character,
       coalesce(sum(CASE WHEN regexp_matches(w, '[^a-zA-Z0-9]') THEN 0 ELSE 1 END), 0)::BIGINT
         AS without_special_character
FROM t
