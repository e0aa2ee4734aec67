-- Raw rows dropped by preparation, with the reason.
SELECT project_id, exported_at, final_status AS raw_final_status,
  CASE WHEN (CASE WHEN regexp_full_match(trim(final_status), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(final_status), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(final_status), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) END AS INTEGER) END) IS NULL THEN 'label_missing' ELSE 'label_invalid' END AS reason
FROM campaigns
WHERE NOT coalesce((CASE WHEN regexp_full_match(trim(final_status), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(final_status), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(final_status), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) END AS INTEGER) END) IN (0, 1), false)
