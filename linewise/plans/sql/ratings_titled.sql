-- Every valid rating with its movie's current title and genres.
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
), movies AS (SELECT movie_id, c.title AS title, c.genres AS genres FROM cur), r AS (SELECT file_name, byte_offset, line, string_split(line, ',') AS f FROM rating_lines),
valid AS (
  SELECT file_name, byte_offset, f[1] AS user_id, f[2] AS movie_id,
         CAST(trim(f[3]) AS DOUBLE) AS rating,
         make_timestamp(CAST(trim(f[4]) AS BIGINT) * 1000000) AS rated_at
  FROM r
  WHERE f[1] <> 'userId' AND len(f) >= 4 AND regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(f[1]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL
    AND regexp_full_match(trim(f[2]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[2]) AS BIGINT) IS NOT NULL
    AND regexp_full_match(trim(f[4]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[4]) AS BIGINT) IS NOT NULL
)
SELECT v.file_name, v.byte_offset, v.user_id, v.movie_id, v.rating, v.rated_at,
       movies.title, movies.genres
FROM valid v LEFT JOIN movies ON v.movie_id = movies.movie_id
