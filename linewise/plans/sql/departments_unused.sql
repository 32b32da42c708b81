-- Departments that no accepted employee line names.
WITH s AS (SELECT file_name, byte_offset, string_split(line, ',') AS f FROM department_lines),
cur AS (SELECT f[1] AS dept_no, arg_max(f[2], (file_name, byte_offset)) AS dept_name
        FROM s WHERE len(f) >= 2 GROUP BY f[1]),
e AS (SELECT string_split(line, ',') AS f FROM employee_lines)
SELECT dept_no, dept_name FROM cur
WHERE dept_no NOT IN (SELECT f[7] FROM e WHERE len(f) >= 7)
