-- Every word-count line cut at its first tab.
SELECT file_name, byte_offset,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1)
            ELSE line END AS word,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1)
            ELSE '' END AS value
FROM count_lines
