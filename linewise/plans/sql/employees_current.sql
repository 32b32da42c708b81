-- Each emp_no's fields from its last line, with the number of its lines.
WITH s AS (SELECT file_name, byte_offset, string_split(line, ',') AS f FROM employee_lines),
e AS (SELECT * FROM s WHERE len(f) >= 7),
l AS (SELECT f[1] AS emp_no, arg_max(f, (file_name, byte_offset)) AS f, count(*) AS versions
      FROM e GROUP BY f[1])
SELECT emp_no, f[2] AS birth_date, f[3] AS first_name, f[4] AS last_name, f[5] AS gender,
       f[6] AS hire_date, f[7] AS dept_no, versions::BIGINT AS versions
FROM l
