-- Word frequencies per source file.
SELECT file_name, word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT file_name, unnest(string_split(value, ' ')) AS word FROM text_lines) w GROUP BY file_name, word
