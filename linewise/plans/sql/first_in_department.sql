-- Every employee line but the first of its department, with the first's number and name.
WITH s AS (SELECT file_name, byte_offset, string_split(line, ',') AS f FROM employee_lines),
n AS (SELECT file_name, byte_offset, f[7] AS dept_no, f[1] AS emp_no, f[3] AS first_name,
             row_number() OVER (PARTITION BY f[7] ORDER BY f[1] COLLATE "binary", file_name, byte_offset) AS seq
      FROM s WHERE len(f) >= 7)
SELECT n.file_name, n.byte_offset, n.dept_no, n.emp_no, f.emp_no AS first_emp_no,
       f.first_name AS first_first_name
FROM n JOIN n f ON f.dept_no = n.dept_no AND f.seq = 1 WHERE n.seq > 1
