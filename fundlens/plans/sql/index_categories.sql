-- Country and currency label indexes by falling frequency.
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
), c AS (
  SELECT 'country2' AS column_name, country2 AS label, CAST(count(*) AS BIGINT) AS count FROM prepared GROUP BY country2
  UNION ALL SELECT 'currency2', currency2, CAST(count(*) AS BIGINT) FROM prepared GROUP BY currency2
)
SELECT column_name, label, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, label ASC) - 1 AS INTEGER) AS index, count
FROM c
