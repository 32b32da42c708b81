-- Employee numbers on two or more accepted lines.
WITH s AS (SELECT line, string_split(line, ',') AS f FROM employee_lines)
SELECT f[1] AS emp_no, count(*)::BIGINT AS lines, count(DISTINCT line)::BIGINT AS variants,
       count(DISTINCT f[7])::BIGINT AS departments
FROM s WHERE len(f) >= 7 GROUP BY f[1] HAVING count(*) >= 2
