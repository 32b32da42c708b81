-- Per movie and UTC calendar year of the rating time: count and mean of valid ratings.
WITH r AS (SELECT string_split(line, ',') AS f FROM rating_lines),
valid AS (
  SELECT f[2] AS movie_id, CAST(trim(f[3]) AS DOUBLE) AS rating,
         make_timestamp(CAST(trim(f[4]) AS BIGINT) * 1000000) AS rated_at
  FROM r
  WHERE f[1] <> 'userId' AND len(f) >= 4
    AND regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(f[1]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL
    AND regexp_full_match(trim(f[2]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[2]) AS BIGINT) IS NOT NULL
    AND regexp_full_match(trim(f[4]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[4]) AS BIGINT) IS NOT NULL
)
SELECT movie_id, CAST(year(rated_at) AS INTEGER) AS year, count(*)::BIGINT AS ratings,
       avg(rating) AS avg_rating
FROM valid GROUP BY 1, 2
