-- Every source file of the six line tables with its lines and bytes.
WITH u AS (
  SELECT 'corpus_lines' AS source, file_name, line FROM corpus_lines
  UNION ALL SELECT 'count_lines', file_name, line FROM count_lines
  UNION ALL SELECT 'employee_lines', file_name, line FROM employee_lines
  UNION ALL SELECT 'department_lines', file_name, line FROM department_lines
  UNION ALL SELECT 'movie_lines', file_name, line FROM movie_lines
  UNION ALL SELECT 'rating_lines', file_name, line FROM rating_lines
)
SELECT source, file_name, count(*)::BIGINT AS lines, sum(octet_length(encode(line)) + 1)::BIGINT AS bytes
FROM u GROUP BY 1, 2
