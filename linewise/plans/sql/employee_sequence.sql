-- Employee lines numbered within each dept_no by emp_no (bytes), then file order.
WITH s AS (SELECT file_name, byte_offset, string_split(line, ',') AS f FROM employee_lines)
SELECT f[7] AS dept_no,
       row_number() OVER (PARTITION BY f[7] ORDER BY f[1] COLLATE "binary", file_name, byte_offset)::BIGINT AS seq,
       f[1] AS emp_no, f[3] AS first_name, file_name, byte_offset
FROM s WHERE len(f) >= 7
