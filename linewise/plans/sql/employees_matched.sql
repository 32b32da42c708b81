-- Accepted employee lines whose dept_no matches a department, with its name.
WITH s AS (SELECT string_split(line, ',') AS f FROM employee_lines),
ds AS (SELECT file_name, byte_offset, string_split(line, ',') AS f FROM department_lines),
d AS (SELECT f[1] AS dept_no, arg_max(f[2], (file_name, byte_offset)) AS dept_name
      FROM ds WHERE len(f) >= 2 GROUP BY f[1])
SELECT s.f[1] AS emp_no, s.f[3] AS first_name, s.f[5] AS gender, d.dept_name
FROM s JOIN d ON s.f[7] = d.dept_no WHERE len(s.f) >= 7
