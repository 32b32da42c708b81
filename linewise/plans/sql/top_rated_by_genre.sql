-- Per genre, the 30 greatest distinct averages of catalogue movies.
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
a AS (
  SELECT movies.movie_id, movies.title, coalesce(s.total / s.n, 0.0) AS avg_rating, movies.genres
  FROM movies LEFT JOIN
       (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM scored GROUP BY movie_id) s
       ON movies.movie_id = s.movie_id
), g AS (
  SELECT DISTINCT movie_id, title, avg_rating, unnest(string_split(genres, '|')) AS genre
  FROM a WHERE genres IS NOT NULL AND genres <> ''
), d AS (
  SELECT genre, avg_rating, arg_max(title, movie_id COLLATE "binary") AS title FROM g GROUP BY 1, 2
), ranked AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC) AS rank FROM d)
SELECT genre, rank::INTEGER AS rank, avg_rating, title FROM ranked WHERE rank <= 30
