-- One row per token with its line position and 0-based place in the line.
WITH t AS (
  SELECT file_name, byte_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks
  FROM corpus_lines
)
SELECT file_name, byte_offset, (i - 1)::INTEGER AS pos,
       lower(replace(toks[i], 'İ', 'i̇')) AS word
FROM t, range(1, len(toks) + 1) r(i)
