-- Summary statistics of the converted goal, backers_count and final_status.
SELECT 'goal' AS column_name, CAST(count((CASE WHEN regexp_full_match(trim(goal), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(goal), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(goal), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(goal), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(goal), '^[+-]?([0-9]*)', 1) END AS INTEGER) END)) AS BIGINT) AS count, CAST(avg((CASE WHEN regexp_full_match(trim(goal), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(goal), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(goal), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(goal), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(goal), '^[+-]?([0-9]*)', 1) END AS INTEGER) END)) AS DOUBLE) AS mean, CAST(stddev_samp((CASE WHEN regexp_full_match(trim(goal), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(goal), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(goal), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(goal), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(goal), '^[+-]?([0-9]*)', 1) END AS INTEGER) END)) AS DOUBLE) AS stddev, CAST(min((CASE WHEN regexp_full_match(trim(goal), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(goal), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(goal), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(goal), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(goal), '^[+-]?([0-9]*)', 1) END AS INTEGER) END)) AS INTEGER) AS min, CAST(max((CASE WHEN regexp_full_match(trim(goal), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(goal), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(goal), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(goal), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(goal), '^[+-]?([0-9]*)', 1) END AS INTEGER) END)) AS INTEGER) AS max FROM campaigns
UNION ALL SELECT 'backers_count' AS column_name, CAST(count((CASE WHEN regexp_full_match(trim(backers_count), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(backers_count), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(backers_count), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(backers_count), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(backers_count), '^[+-]?([0-9]*)', 1) END AS INTEGER) END)) AS BIGINT) AS count, CAST(avg((CASE WHEN regexp_full_match(trim(backers_count), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(backers_count), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(backers_count), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(backers_count), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(backers_count), '^[+-]?([0-9]*)', 1) END AS INTEGER) END)) AS DOUBLE) AS mean, CAST(stddev_samp((CASE WHEN regexp_full_match(trim(backers_count), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(backers_count), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(backers_count), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(backers_count), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(backers_count), '^[+-]?([0-9]*)', 1) END AS INTEGER) END)) AS DOUBLE) AS stddev, CAST(min((CASE WHEN regexp_full_match(trim(backers_count), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(backers_count), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(backers_count), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(backers_count), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(backers_count), '^[+-]?([0-9]*)', 1) END AS INTEGER) END)) AS INTEGER) AS min, CAST(max((CASE WHEN regexp_full_match(trim(backers_count), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(backers_count), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(backers_count), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(backers_count), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(backers_count), '^[+-]?([0-9]*)', 1) END AS INTEGER) END)) AS INTEGER) AS max FROM campaigns
UNION ALL SELECT 'final_status' AS column_name, CAST(count((CASE WHEN regexp_full_match(trim(final_status), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(final_status), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(final_status), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) END AS INTEGER) END)) AS BIGINT) AS count, CAST(avg((CASE WHEN regexp_full_match(trim(final_status), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(final_status), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(final_status), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) END AS INTEGER) END)) AS DOUBLE) AS mean, CAST(stddev_samp((CASE WHEN regexp_full_match(trim(final_status), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(final_status), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(final_status), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) END AS INTEGER) END)) AS DOUBLE) AS stddev, CAST(min((CASE WHEN regexp_full_match(trim(final_status), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(final_status), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(final_status), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) END AS INTEGER) END)) AS INTEGER) AS min, CAST(max((CASE WHEN regexp_full_match(trim(final_status), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(final_status), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(final_status), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) END AS INTEGER) END)) AS INTEGER) AS max FROM campaigns
