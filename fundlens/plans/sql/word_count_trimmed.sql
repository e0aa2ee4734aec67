-- Word frequencies without empty pieces at line ends.
SELECT word, CAST(count(*) AS BIGINT) AS count FROM (SELECT unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_lines) w GROUP BY word
