-- On-time state changes per UTC event day and converted label.
SELECT CAST(to_timestamp((CASE WHEN regexp_full_match(trim(state_changed_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(state_changed_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(state_changed_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(state_changed_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(state_changed_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END)) AT TIME ZONE 'UTC' AS DATE) AS event_day, (CASE WHEN regexp_full_match(trim(final_status), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(final_status), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(final_status), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) END AS INTEGER) END) AS final_status,
  CAST(count(*) AS BIGINT) AS count
FROM campaigns
WHERE (CASE WHEN regexp_full_match(trim(state_changed_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(state_changed_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(state_changed_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(state_changed_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(state_changed_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) IS NOT NULL
  AND NOT (epoch_us(exported_at) > ((floor((CASE WHEN regexp_full_match(trim(state_changed_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(state_changed_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(state_changed_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(state_changed_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(state_changed_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) / 86400) + 1) * 86400 + 48 * 3600) * 1000000)
GROUP BY 1, 2
