-- Hires of the current employees by department, year and gender, with all subtotals.
WITH s AS (SELECT file_name, byte_offset, string_split(line, ',') AS f FROM employee_lines),
cur AS (SELECT arg_max(f, (file_name, byte_offset)) AS f FROM s WHERE len(f) >= 7 GROUP BY f[1]),
hired AS (
  SELECT f[7] AS dept_no, CAST(substr(f[6], 1, 4) AS INTEGER) AS hire_year, f[5] AS gender
  FROM cur WHERE regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[6] AS DATE) IS NOT NULL
),
d AS (SELECT dept_no, dept_name FROM (-- One name per dept_no from its last line in file order.
WITH s AS (SELECT file_name, byte_offset, string_split(line, ',') AS f FROM department_lines)
SELECT f[1] AS dept_no, arg_max(f[2], (file_name, byte_offset)) AS dept_name
FROM s WHERE len(f) >= 2 GROUP BY f[1]
)),
totals AS (SELECT dept_no, hire_year, gender, count(*) AS hires FROM hired GROUP BY CUBE (dept_no, hire_year, gender))
SELECT t.dept_no, CASE WHEN t.dept_no IS NOT NULL THEN coalesce(d.dept_name, 'Not Found') END AS dept_name,
       t.hire_year, t.gender, t.hires
FROM totals t LEFT JOIN d ON d.dept_no = t.dept_no
