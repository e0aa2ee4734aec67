-- The ten most frequent words.
SELECT CAST(rank AS INTEGER) AS rank, word, count FROM (SELECT *, row_number() OVER (ORDER BY count DESC, word ASC) AS rank FROM (SELECT word, CAST(count(*) AS BIGINT) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines) w GROUP BY word) s) r WHERE rank <= 10
