-- Output rows of the three employee joins that they do not give equally often.
WITH s AS (SELECT file_name, byte_offset, string_split(line, ',') AS f FROM employee_lines),
e AS (SELECT * FROM s WHERE len(f) >= 7),
ds AS (SELECT file_name, byte_offset, string_split(line, ',') AS f FROM department_lines),
d AS (SELECT f[1] AS dept_no, arg_max(f[2], (file_name, byte_offset)) AS dept_name
      FROM ds WHERE len(f) >= 2 GROUP BY f[1]),
p AS (SELECT arg_max(f, (file_name, byte_offset)) AS f FROM e GROUP BY f[7], f[1]),
o AS (SELECT f, coalesce(dept_name, 'Not Found') AS dept_name, 1 AS m, 0 AS r, 0 AS x
      FROM e LEFT JOIN d ON f[7] = dept_no
      UNION ALL
      SELECT f, coalesce(dept_name, ''), 0, 1, 0 FROM p LEFT JOIN d ON f[7] = dept_no
      UNION ALL
      SELECT f, dept_name, 0, 0, 1 FROM e JOIN d ON f[7] = dept_no)
SELECT f[1] AS emp_no, f[3] AS first_name, f[5] AS gender, dept_name,
       sum(m)::BIGINT AS map_side, sum(r)::BIGINT AS reduce_side, sum(x)::BIGINT AS secondary_sort
FROM o GROUP BY ALL HAVING sum(m) <> sum(r) OR sum(m) <> sum(x)
