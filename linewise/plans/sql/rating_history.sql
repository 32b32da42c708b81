-- Every valid rating with what its user and its movie had shown before that second.
WITH r AS (SELECT file_name, byte_offset, line, string_split(line, ',') AS f FROM rating_lines),
valid AS (
  SELECT file_name, byte_offset, f[1] AS user_id, f[2] AS movie_id,
         CAST(trim(f[3]) AS DOUBLE) AS rating,
         CAST(trim(f[4]) AS BIGINT) AS rated_seconds
  FROM r
  WHERE f[1] <> 'userId' AND len(f) >= 4 AND regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(f[1]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL
    AND regexp_full_match(trim(f[2]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[2]) AS BIGINT) IS NOT NULL
    AND regexp_full_match(trim(f[4]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[4]) AS BIGINT) IS NOT NULL
)
SELECT file_name, byte_offset, user_id, movie_id, rating,
       count(*) OVER u AS user_ratings, avg(rating) OVER u AS user_avg,
       count(*) OVER m AS movie_ratings, avg(rating) OVER m AS movie_avg,
       avg(rating) OVER (PARTITION BY movie_id ORDER BY rated_seconds
                         RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING) AS movie_avg_30d,
       arg_max(rating, (rated_seconds, file_name, byte_offset)) OVER (
         PARTITION BY user_id, movie_id ORDER BY rated_seconds
         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_rating
FROM valid
WINDOW u AS (PARTITION BY user_id ORDER BY rated_seconds RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       m AS (PARTITION BY movie_id ORDER BY rated_seconds RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
