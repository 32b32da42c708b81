-- Current employees per department name; unknown departments as Not Found.
WITH s AS (SELECT file_name, byte_offset, string_split(line, ',') AS f FROM employee_lines),
cur AS (SELECT arg_max(f, (file_name, byte_offset)) AS f FROM s WHERE len(f) >= 7 GROUP BY f[1]),
ds AS (SELECT file_name, byte_offset, string_split(line, ',') AS f FROM department_lines),
d AS (SELECT f[1] AS dept_no, arg_max(f[2], (file_name, byte_offset)) AS dept_name
      FROM ds WHERE len(f) >= 2 GROUP BY f[1])
SELECT coalesce(d.dept_name, 'Not Found') AS dept_name, count(*)::BIGINT AS employees,
       count(*) FILTER (WHERE cur.f[5] = 'F')::BIGINT AS women,
       count(*) FILTER (WHERE cur.f[5] = 'M')::BIGINT AS men
FROM cur LEFT JOIN d ON cur.f[7] = d.dept_no GROUP BY 1
