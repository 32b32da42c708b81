-- One row per (dept_no, emp_no) with the last line's name and gender; '' when unknown.
WITH s AS (SELECT file_name, byte_offset, string_split(line, ',') AS f FROM employee_lines),
p AS (SELECT f[7] AS dept_no, f[1] AS emp_no, arg_max(f, (file_name, byte_offset)) AS f
      FROM s WHERE len(f) >= 7 GROUP BY f[7], f[1]),
ds AS (SELECT file_name, byte_offset, string_split(line, ',') AS f FROM department_lines),
d AS (SELECT f[1] AS dept_no, arg_max(f[2], (file_name, byte_offset)) AS dept_name
      FROM ds WHERE len(f) >= 2 GROUP BY f[1])
SELECT p.emp_no, p.f[3] AS first_name, p.f[5] AS gender, coalesce(d.dept_name, '') AS dept_name
FROM p LEFT JOIN d ON p.dept_no = d.dept_no
