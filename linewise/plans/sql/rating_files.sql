-- Per rating file: valid, header and rejected counts and the valid time range.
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
)
SELECT r.file_name,
       count(v.byte_offset)::BIGINT AS valid,
       count(*) FILTER (WHERE r.f[1] = 'userId')::BIGINT AS headers,
       (count(*) - count(v.byte_offset) - count(*) FILTER (WHERE r.f[1] = 'userId'))::BIGINT AS rejected,
       min(v.rated_at) AS first_at, max(v.rated_at) AS last_at
FROM r LEFT JOIN valid v ON r.file_name = v.file_name AND r.byte_offset = v.byte_offset
GROUP BY r.file_name
