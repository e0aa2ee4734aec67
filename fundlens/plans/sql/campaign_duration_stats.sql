-- Campaign length in UTC calendar days per valid label.
SELECT final_status, CAST(count(*) AS BIGINT) AS n, avg(days) AS mean_days, CAST(min(days) AS INTEGER) AS min_days,
  CAST(max(days) AS INTEGER) AS max_days, stddev_samp(days) AS stddev_days
FROM (SELECT (CASE WHEN regexp_full_match(trim(final_status), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(final_status), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(final_status), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) END AS INTEGER) END) AS final_status, CAST(floor((CASE WHEN regexp_full_match(trim(deadline), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(deadline), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(deadline), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(deadline), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(deadline), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) / 86400) - floor((CASE WHEN regexp_full_match(trim(launched_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(launched_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(launched_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) / 86400) AS INTEGER) AS days FROM campaigns WHERE (CASE WHEN regexp_full_match(trim(final_status), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(final_status), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(final_status), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) END AS INTEGER) END) IN (0, 1)) t
WHERE days IS NOT NULL GROUP BY final_status
