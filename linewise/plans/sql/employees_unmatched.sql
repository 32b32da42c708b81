-- Accepted employee lines whose dept_no equals no department number.
WITH s AS (SELECT file_name, byte_offset, string_split(line, ',') AS f FROM employee_lines),
d AS (SELECT DISTINCT string_split(line, ',')[1] AS dept_no FROM department_lines)
SELECT file_name, byte_offset, f[1] AS emp_no, f[7] AS dept_no
FROM s WHERE len(f) >= 7 AND f[7] NOT IN (SELECT dept_no FROM d)
