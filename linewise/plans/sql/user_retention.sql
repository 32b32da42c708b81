-- Of the users new in each month, how many rate in the months after.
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
active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', rated_at) AS DATE) AS month FROM valid),
since AS (SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS first_month FROM active),
counts AS (
  SELECT first_month, CAST(date_diff('month', first_month, month) AS INTEGER) AS months_later,
         count(*) AS active_users
  FROM since GROUP BY 1, 2
)
SELECT c.first_month, c.months_later, n.active_users AS new_users, c.active_users,
       c.active_users / n.active_users AS share
FROM counts c JOIN counts n ON n.first_month = c.first_month AND n.months_later = 0
