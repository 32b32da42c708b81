-- Per movie and rating value: count and share of the movie's ratings.
WITH r AS (SELECT file_name, byte_offset, line, string_split(line, ',') AS f FROM rating_lines),
scored AS (
  SELECT f[1] AS user_id, f[2] AS movie_id, CAST(trim(f[3]) AS DOUBLE) AS rating FROM r
  WHERE f[1] <> 'userId' AND len(f) >= 3 AND regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
c AS (SELECT movie_id, rating, count(*) AS ratings FROM scored GROUP BY 1, 2)
SELECT movie_id, rating, ratings::BIGINT AS ratings,
       ratings / sum(ratings) OVER (PARTITION BY movie_id) AS share
FROM c
