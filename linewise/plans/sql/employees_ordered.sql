-- Employee lines ordered by dept_no, emp_no (bytes), then file order.
WITH s AS (SELECT file_name, byte_offset, string_split(line, ',') AS f FROM employee_lines)
SELECT f[7] AS dept_no, f[1] AS emp_no, f[7] || ', ' || f[1] AS pair_key, file_name, byte_offset
FROM s WHERE len(f) >= 7
ORDER BY f[7] COLLATE "binary", f[1] COLLATE "binary", file_name, byte_offset
