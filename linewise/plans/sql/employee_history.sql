-- Per emp_no, its departments in file order with consecutive repeats collapsed.
WITH s AS (SELECT file_name, byte_offset, string_split(line, ',') AS f FROM employee_lines),
e AS (SELECT f[1] AS emp_no, f[7] AS dept_no, file_name, byte_offset,
             lag(f[7]) OVER (PARTITION BY f[1] ORDER BY file_name, byte_offset) AS prev
      FROM s WHERE len(f) >= 7),
c AS (SELECT * FROM e WHERE prev IS NULL OR prev <> dept_no),
h AS (SELECT emp_no, list(dept_no ORDER BY file_name, byte_offset) AS departments FROM c GROUP BY emp_no)
SELECT emp_no, departments, (len(departments) - 1)::INTEGER AS moves,
       departments[-1] AS current_dept_no
FROM h
