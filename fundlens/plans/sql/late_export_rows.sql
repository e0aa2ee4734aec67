-- Rows exported more than 48 hours after the end of their state-change UTC day.
SELECT project_id, exported_at, CAST(to_timestamp((CASE WHEN regexp_full_match(trim(state_changed_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(state_changed_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(state_changed_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(state_changed_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(state_changed_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END)) AT TIME ZONE 'UTC' AS DATE) AS event_day,
  (epoch_us(exported_at) / 1e6 - (CASE WHEN regexp_full_match(trim(state_changed_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(state_changed_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(state_changed_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(state_changed_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(state_changed_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END)) / 3600.0 AS delay_hours
FROM campaigns
WHERE epoch_us(exported_at) > ((floor((CASE WHEN regexp_full_match(trim(state_changed_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(state_changed_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(state_changed_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(state_changed_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(state_changed_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) / 86400) + 1) * 86400 + 48 * 3600) * 1000000
