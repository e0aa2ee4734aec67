-- Frequency reports of the raw export in long form.
SELECT report, value, value2, CAST(count(*) AS BIGINT) AS count FROM (
  SELECT 'disable_communication' AS report, disable_communication AS value, CAST(NULL AS VARCHAR) AS value2 FROM campaigns
  UNION ALL SELECT 'country', country, NULL FROM campaigns
  UNION ALL SELECT 'currency', currency, NULL FROM campaigns
  UNION ALL SELECT 'state_changed_at', CAST((CASE WHEN regexp_full_match(trim(state_changed_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(state_changed_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(state_changed_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(state_changed_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(state_changed_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) AS VARCHAR), NULL FROM campaigns
  UNION ALL SELECT 'backers_count', CAST((CASE WHEN regexp_full_match(trim(backers_count), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(backers_count), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(backers_count), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(backers_count), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(backers_count), '^[+-]?([0-9]*)', 1) END AS INTEGER) END) AS VARCHAR), NULL FROM campaigns
  UNION ALL SELECT 'final_status', CAST((CASE WHEN regexp_full_match(trim(final_status), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(final_status), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(final_status), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) END AS INTEGER) END) AS VARCHAR), NULL FROM campaigns
  UNION ALL SELECT 'country_currency', country, currency FROM campaigns
  UNION ALL SELECT 'shifted_currency', currency, NULL FROM campaigns WHERE country = 'False'
) t
GROUP BY report, value, value2
