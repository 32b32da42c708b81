-- Per user: sessions (a gap over 30 minutes starts one), longest session, ratings per session.
WITH r AS (SELECT file_name, byte_offset, string_split(line, ',') AS f FROM rating_lines),
valid AS (
  SELECT file_name, byte_offset, f[1] AS user_id,
         make_timestamp(CAST(trim(f[4]) AS BIGINT) * 1000000) AS rated_at
  FROM r
  WHERE f[1] <> 'userId' AND len(f) >= 4
    AND regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(f[1]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL
    AND regexp_full_match(trim(f[2]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[2]) AS BIGINT) IS NOT NULL
    AND regexp_full_match(trim(f[4]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[4]) AS BIGINT) IS NOT NULL
), numbered AS (
  SELECT user_id, sum(start) OVER (PARTITION BY user_id ORDER BY rated_at, file_name, byte_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM (SELECT v.*, CASE WHEN lag(rated_at) OVER w IS NULL
                           OR epoch(rated_at) - epoch(lag(rated_at) OVER w) > 1800
                         THEN 1 ELSE 0 END AS start
        FROM valid v WINDOW w AS (PARTITION BY user_id ORDER BY rated_at, file_name, byte_offset))
), lengths AS (
  SELECT user_id, session, count(*) AS length FROM numbered GROUP BY 1, 2
)
SELECT user_id, count(*)::BIGINT AS sessions, max(length)::BIGINT AS longest_session,
       sum(length) / count(*) AS ratings_per_session, sum(length)::BIGINT AS ratings
FROM lengths GROUP BY user_id
