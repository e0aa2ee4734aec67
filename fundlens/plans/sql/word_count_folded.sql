-- Word frequencies merged by lower-cased form.
SELECT lower(regexp_replace(replace(word, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS word, CAST(sum(count) AS BIGINT) AS count FROM (SELECT word, CAST(count(*) AS BIGINT) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines) w GROUP BY word) c GROUP BY 1
