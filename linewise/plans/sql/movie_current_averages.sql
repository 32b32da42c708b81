-- Average per movie over each user's current rating.
WITH r AS (SELECT file_name, byte_offset, line, string_split(line, ',') AS f FROM rating_lines),
valid AS (
  SELECT file_name, byte_offset, f[1] AS user_id, f[2] AS movie_id,
         CAST(trim(f[3]) AS DOUBLE) AS rating,
         make_timestamp(CAST(trim(f[4]) AS BIGINT) * 1000000) AS rated_at
  FROM r
  WHERE f[1] <> 'userId' AND len(f) >= 4 AND regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(f[1]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL
    AND regexp_full_match(trim(f[2]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[2]) AS BIGINT) IS NOT NULL
    AND regexp_full_match(trim(f[4]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[4]) AS BIGINT) IS NOT NULL
),
c AS (SELECT movie_id, arg_max(rating, (rated_at, file_name, byte_offset)) AS rating
      FROM valid GROUP BY user_id, movie_id)
SELECT movie_id, count(*)::BIGINT AS raters, avg(rating) AS avg_rating FROM c GROUP BY movie_id
