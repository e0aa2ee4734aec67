-- Top ten words under four counting variants.
SELECT 'split' AS variant, * FROM (SELECT CAST(rank AS INTEGER) AS rank, word, count FROM (SELECT *, row_number() OVER (ORDER BY count DESC, word ASC) AS rank FROM (SELECT word, CAST(count(*) AS BIGINT) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines) w GROUP BY word) s) r WHERE rank <= 10) a
UNION ALL SELECT 'trimmed', * FROM (SELECT CAST(rank AS INTEGER) AS rank, word, count FROM (SELECT *, row_number() OVER (ORDER BY count DESC, word ASC) AS rank FROM (SELECT word, CAST(count(*) AS BIGINT) AS count FROM (SELECT unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_lines) w GROUP BY word) s) r WHERE rank <= 10) b
UNION ALL SELECT 'split_folded', * FROM (SELECT CAST(rank AS INTEGER) AS rank, word, count FROM (SELECT *, row_number() OVER (ORDER BY count DESC, word ASC) AS rank FROM (SELECT lower(regexp_replace(replace(word, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS word, CAST(sum(count) AS BIGINT) AS count FROM (SELECT word, CAST(count(*) AS BIGINT) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines) w GROUP BY word) c GROUP BY 1) s) r WHERE rank <= 10) c
UNION ALL SELECT 'trimmed_folded', * FROM (SELECT CAST(rank AS INTEGER) AS rank, word, count FROM (SELECT *, row_number() OVER (ORDER BY count DESC, word ASC) AS rank FROM (SELECT lower(regexp_replace(replace(word, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS word, CAST(sum(count) AS BIGINT) AS count FROM (SELECT word, CAST(count(*) AS BIGINT) AS count FROM (SELECT unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_lines) w GROUP BY word) c GROUP BY 1) s) r WHERE rank <= 10) d
