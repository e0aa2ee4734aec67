-- Calendar days from launch to deadline in UTC and in Europe/Paris.
SELECT project_id, exported_at, CAST(floor((CASE WHEN regexp_full_match(trim(deadline), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(deadline), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(deadline), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(deadline), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(deadline), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) / 86400) - floor((CASE WHEN regexp_full_match(trim(launched_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(launched_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(launched_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) / 86400) AS INTEGER) AS days_utc,
  CAST(date_diff('day', CAST(timezone('Europe/Paris', to_timestamp((CASE WHEN regexp_full_match(trim(launched_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(launched_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(launched_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END))) AS DATE), CAST(timezone('Europe/Paris', to_timestamp((CASE WHEN regexp_full_match(trim(deadline), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(deadline), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(deadline), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(deadline), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(deadline), '^[+-]?([0-9]*)', 1) END AS BIGINT) END))) AS DATE)) AS INTEGER) AS days_paris
FROM campaigns
