-- Distance of each export year's values from those of all earlier years, by feature.
WITH prepared AS (
SELECT project_id, exported_at, lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS name, lower(regexp_replace(replace("desc", 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS "desc", lower(regexp_replace(replace(keywords, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS keywords,
  coalesce((CASE WHEN regexp_full_match(trim(goal), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(goal), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(goal), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(goal), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(goal), '^[+-]?([0-9]*)', 1) END AS INTEGER) END), -1) AS goal,
  (CASE WHEN regexp_full_match(trim(final_status), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(final_status), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(final_status), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) END AS INTEGER) END) AS final_status,
  coalesce(CASE WHEN country = 'False' THEN currency ELSE country END, 'unknown') AS country2,
  coalesce(CASE WHEN length(currency) = 3 THEN currency END, 'unknown') AS currency2,
  coalesce(CAST(floor((CASE WHEN regexp_full_match(trim(deadline), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(deadline), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(deadline), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(deadline), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(deadline), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) / 86400) - floor((CASE WHEN regexp_full_match(trim(launched_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(launched_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(launched_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) / 86400) AS INTEGER), -1) AS days_campaign,
  coalesce(CAST(sign(((CASE WHEN regexp_full_match(trim(launched_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(launched_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(launched_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) - (CASE WHEN regexp_full_match(trim(created_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(created_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(created_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(created_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(created_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END))) * ((abs(((CASE WHEN regexp_full_match(trim(launched_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(launched_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(launched_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) - (CASE WHEN regexp_full_match(trim(created_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(created_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(created_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(created_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(created_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END))) * 2000 + 3600) // 7200) / 1000.0 AS DOUBLE), -1.0) AS hours_prepa,
  coalesce((lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) || ' ' || lower(regexp_replace(replace("desc", 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) || ' ' || lower(regexp_replace(replace(keywords, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))), 'unknown') AS text
FROM campaigns
WHERE (CASE WHEN regexp_full_match(trim(final_status), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(final_status), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(final_status), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) END AS INTEGER) END) IN (0, 1)
), tokens AS (
  SELECT exported_at, unnest(regexp_split_to_array(lower(regexp_replace(replace(text, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[^a-zA-Z0-9_]+')) AS token
  FROM prepared
), entries AS (
  SELECT year(exported_at) AS y, 'goal' AS feature, NULL AS label, CAST(goal AS DOUBLE) AS number FROM prepared
  UNION ALL SELECT year(exported_at), 'days_campaign', NULL, days_campaign FROM prepared
  UNION ALL SELECT year(exported_at), 'hours_prepa', NULL, hours_prepa FROM prepared
  UNION ALL SELECT year(exported_at), 'country2', country2, NULL FROM prepared
  UNION ALL SELECT year(exported_at), 'currency2', currency2, NULL FROM prepared
  UNION ALL SELECT year(exported_at), 'final_status', CAST(final_status AS VARCHAR), NULL FROM prepared
  UNION ALL SELECT year(exported_at), 'text', token, NULL FROM tokens
    WHERE token <> '' AND token NOT IN (SELECT lower(word) FROM stop_words)
), years AS (SELECT DISTINCT y AS export_year FROM entries
), shares AS (
  SELECT export_year, feature, label, number, count(*) FILTER (y < export_year) AS past, count(*) FILTER (y = export_year) AS new,
    sum(count(*) FILTER (y < export_year)) OVER part AS n_past, sum(count(*) FILTER (y = export_year)) OVER part AS n_new,
    sum(count(*) FILTER (y < export_year)) OVER upto AS past_upto, sum(count(*) FILTER (y = export_year)) OVER upto AS new_upto
  FROM entries JOIN years ON y <= export_year
  GROUP BY export_year, feature, label, number
  WINDOW part AS (PARTITION BY export_year, feature), upto AS (PARTITION BY export_year, feature ORDER BY number)
)
SELECT CAST(export_year AS INTEGER) AS export_year, feature, CAST(n_past AS BIGINT) AS n_past, CAST(n_new AS BIGINT) AS n_new,
  CASE WHEN feature IN ('goal', 'days_campaign', 'hours_prepa') THEN max(abs(past_upto / n_past - new_upto / n_new))
    ELSE sum(abs(past / n_past - new / n_new)) / 2 END AS distance
FROM shares WHERE n_past > 0 AND n_new > 0
GROUP BY export_year, feature, n_past, n_new
