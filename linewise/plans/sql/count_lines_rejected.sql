-- Word-count lines whose value, trimmed, is not -?digits within 64 bits.
WITH p AS (
  SELECT file_name, byte_offset, line, strpos(line, chr(9)) > 0 AS has_tab,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1)
              ELSE '' END AS value
  FROM count_lines
)
SELECT file_name, byte_offset, line, CASE WHEN has_tab THEN 'bad_count' ELSE 'no_tab' END AS reason
FROM p
WHERE NOT has_tab OR NOT regexp_full_match(trim(value), '-?[0-9]+')
   OR TRY_CAST(trim(value) AS BIGINT) IS NULL
