-- Lower-cased forms reached by two or more distinct words.
SELECT lower(regexp_replace(replace(word, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS folded, CAST(count(*) AS INTEGER) AS n_forms, CAST(sum(count) AS BIGINT) AS total,
  first(word ORDER BY count DESC, word ASC) AS top_form
FROM (SELECT word, CAST(count(*) AS BIGINT) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines) w GROUP BY word) c GROUP BY 1 HAVING count(*) >= 2
