-- Hours from creation to launch, rounded half away from zero to 3 places.
SELECT project_id, exported_at, CAST(sign(((CASE WHEN regexp_full_match(trim(launched_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(launched_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(launched_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) - (CASE WHEN regexp_full_match(trim(created_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(created_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(created_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(created_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(created_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END))) * ((abs(((CASE WHEN regexp_full_match(trim(launched_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(launched_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(launched_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) - (CASE WHEN regexp_full_match(trim(created_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(created_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(created_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(created_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(created_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END))) * 2000 + 3600) // 7200) / 1000.0 AS DOUBLE) AS hours_prepa FROM campaigns
