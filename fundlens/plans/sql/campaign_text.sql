-- Lower-cased title, description, keywords and their joined text.
SELECT project_id, exported_at, lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS name, lower(regexp_replace(replace("desc", 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS "desc", lower(regexp_replace(replace(keywords, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS keywords,
  (lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) || ' ' || lower(regexp_replace(replace("desc", 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) || ' ' || lower(regexp_replace(replace(keywords, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))) AS text
FROM campaigns
