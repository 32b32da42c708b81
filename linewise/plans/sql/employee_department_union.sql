-- Employee and department records stacked with a source tag.
WITH e AS (SELECT file_name, byte_offset, string_split(line, ',') AS f FROM employee_lines),
d AS (SELECT file_name, byte_offset, string_split(line, ',') AS f FROM department_lines)
SELECT 'employee' AS source, file_name, byte_offset, f[7] AS dept_no, f[1] AS emp_no,
       f[3] AS first_name, f[5] AS gender, NULL::VARCHAR AS dept_name
FROM e WHERE len(f) >= 7
UNION ALL
SELECT 'department', file_name, byte_offset, f[1], NULL, NULL, NULL, f[2]
FROM d WHERE len(f) >= 2
