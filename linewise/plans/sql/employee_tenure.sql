-- Completed years since hire, at 2025-01-01, of the current employees per dept_no.
WITH s AS (SELECT file_name, byte_offset, string_split(line, ',') AS f FROM employee_lines),
cur AS (SELECT arg_max(f, (file_name, byte_offset)) AS f FROM s WHERE len(f) >= 7 GROUP BY f[1]),
e AS (SELECT f[7] AS dept_no, date_sub('year', TRY_CAST(f[6] AS DATE), DATE '2025-01-01') AS years
      FROM cur WHERE regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND TRY_CAST(f[6] AS DATE) <= DATE '2025-01-01'),
ds AS (SELECT file_name, byte_offset, string_split(line, ',') AS f FROM department_lines),
d AS (SELECT f[1] AS dept_no, arg_max(f[2], (file_name, byte_offset)) AS dept_name
      FROM ds WHERE len(f) >= 2 GROUP BY f[1])
SELECT e.dept_no, coalesce(any_value(d.dept_name), 'Not Found') AS dept_name,
       count(*)::BIGINT AS employees, avg(years) AS avg_years,
       min(years)::INTEGER AS min_years, max(years)::INTEGER AS max_years
FROM e LEFT JOIN d USING (dept_no) GROUP BY e.dept_no
