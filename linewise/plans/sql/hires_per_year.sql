-- Current employees per (dept_no, hire year) with a valid YYYY-MM-DD hire date.
WITH s AS (SELECT file_name, byte_offset, string_split(line, ',') AS f FROM employee_lines),
cur AS (SELECT arg_max(f, (file_name, byte_offset)) AS f FROM s WHERE len(f) >= 7 GROUP BY f[1])
SELECT f[7] AS dept_no, CAST(substr(f[6], 1, 4) AS INTEGER) AS hire_year, count(*)::BIGINT AS hires
FROM cur WHERE regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND TRY_CAST(f[6] AS DATE) IS NOT NULL
GROUP BY 1, 2
