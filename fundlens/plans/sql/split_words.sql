-- One row per line and space-separated piece.
SELECT file_name, line_no, CAST(generate_subscripts(string_split(value, ' '), 1) - 1 AS INTEGER) AS position,
  unnest(string_split(value, ' ')) AS word
FROM text_lines
