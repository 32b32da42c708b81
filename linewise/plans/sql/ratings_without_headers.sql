-- Every rating line whose text before the first comma is not userId.
SELECT file_name, byte_offset, line FROM rating_lines
WHERE string_split(line, ',')[1] <> 'userId'
