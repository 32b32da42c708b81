-- One name per dept_no from its last line in file order.
WITH s AS (SELECT file_name, byte_offset, string_split(line, ',') AS f FROM department_lines)
SELECT f[1] AS dept_no, arg_max(f[2], (file_name, byte_offset)) AS dept_name
FROM s WHERE len(f) >= 2 GROUP BY f[1]
