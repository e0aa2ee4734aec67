-- Numeric fields present but not convertible.
SELECT project_id, exported_at, 'goal' AS column_name, goal AS raw_value FROM campaigns WHERE goal IS NOT NULL AND (CASE WHEN regexp_full_match(trim(goal), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(goal), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(goal), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(goal), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(goal), '^[+-]?([0-9]*)', 1) END AS INTEGER) END) IS NULL
UNION ALL SELECT project_id, exported_at, 'deadline' AS column_name, deadline AS raw_value FROM campaigns WHERE deadline IS NOT NULL AND (CASE WHEN regexp_full_match(trim(deadline), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(deadline), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(deadline), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(deadline), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(deadline), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) IS NULL
UNION ALL SELECT project_id, exported_at, 'state_changed_at' AS column_name, state_changed_at AS raw_value FROM campaigns WHERE state_changed_at IS NOT NULL AND (CASE WHEN regexp_full_match(trim(state_changed_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(state_changed_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(state_changed_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(state_changed_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(state_changed_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) IS NULL
UNION ALL SELECT project_id, exported_at, 'created_at' AS column_name, created_at AS raw_value FROM campaigns WHERE created_at IS NOT NULL AND (CASE WHEN regexp_full_match(trim(created_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(created_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(created_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(created_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(created_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) IS NULL
UNION ALL SELECT project_id, exported_at, 'launched_at' AS column_name, launched_at AS raw_value FROM campaigns WHERE launched_at IS NOT NULL AND (CASE WHEN regexp_full_match(trim(launched_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(launched_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(launched_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) IS NULL
UNION ALL SELECT project_id, exported_at, 'backers_count' AS column_name, backers_count AS raw_value FROM campaigns WHERE backers_count IS NOT NULL AND (CASE WHEN regexp_full_match(trim(backers_count), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(backers_count), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(backers_count), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(backers_count), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(backers_count), '^[+-]?([0-9]*)', 1) END AS INTEGER) END) IS NULL
UNION ALL SELECT project_id, exported_at, 'final_status' AS column_name, final_status AS raw_value FROM campaigns WHERE final_status IS NOT NULL AND (CASE WHEN regexp_full_match(trim(final_status), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(final_status), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(final_status), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) END AS INTEGER) END) IS NULL
