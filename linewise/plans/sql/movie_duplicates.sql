-- Movie ids on two or more catalogue lines, with the winning title.
WITH m AS (
  SELECT file_name, byte_offset, line,
         regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS raw
  FROM movie_lines
), mv AS (
  SELECT file_name, byte_offset, line, len(raw) AS n,
         [CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(x[2:-2], '""', '"')
               ELSE x END FOR x IN raw] AS f
  FROM m
), cur AS (
  SELECT f[1] AS movie_id,
         arg_max({'title': f[2], 'genres': f[3]}, (file_name, byte_offset)) AS c
  FROM mv WHERE f[1] <> 'movieId' AND n >= 2 GROUP BY f[1]
), movies AS (SELECT movie_id, c.title AS title, c.genres AS genres FROM cur)
SELECT f[1] AS movie_id, count(*)::BIGINT AS lines, count(DISTINCT f[2])::BIGINT AS titles,
       arg_max(f[2], (file_name, byte_offset)) AS current_title
FROM mv WHERE f[1] <> 'movieId' AND n >= 2 GROUP BY f[1] HAVING count(*) >= 2
