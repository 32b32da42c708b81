-- Average and count per genre, each rating counted once per genre of its movie.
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
scored AS (
  SELECT f[1] AS user_id, f[2] AS movie_id, CAST(trim(f[3]) AS DOUBLE) AS rating FROM r
  WHERE f[1] <> 'userId' AND len(f) >= 3 AND regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
g AS (
  SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre
  FROM movies WHERE genres IS NOT NULL AND genres <> ''
)
SELECT genre, count(*)::BIGINT AS ratings, avg(rating) AS avg_rating,
       count(DISTINCT g.movie_id)::BIGINT AS movies
FROM scored JOIN g ON scored.movie_id = g.movie_id GROUP BY genre
