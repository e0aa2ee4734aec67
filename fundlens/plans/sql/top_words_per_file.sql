-- The three most frequent non-empty words of each file.
SELECT file_name, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY count DESC, word ASC) AS rank FROM (
    SELECT file_name, word, CAST(count(*) AS BIGINT) AS count
    FROM (SELECT file_name, unnest(string_split(value, ' ')) AS word FROM text_lines) w
    WHERE word <> '' GROUP BY file_name, word) c) r
WHERE rank <= 3
