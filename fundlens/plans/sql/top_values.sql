-- The ten most frequent values per audited column.
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS FIRST) AS rank
  FROM (SELECT column_name, value, CAST(count(*) AS BIGINT) AS count FROM (
  SELECT 'disable_communication' AS column_name, disable_communication AS value FROM campaigns
  UNION ALL SELECT 'country', country FROM campaigns
  UNION ALL SELECT 'currency', currency FROM campaigns
  UNION ALL SELECT 'state_changed_at', CAST((CASE WHEN regexp_full_match(trim(state_changed_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(state_changed_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(state_changed_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(state_changed_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(state_changed_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) AS VARCHAR) FROM campaigns
  UNION ALL SELECT 'backers_count', CAST((CASE WHEN regexp_full_match(trim(backers_count), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(backers_count), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(backers_count), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(backers_count), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(backers_count), '^[+-]?([0-9]*)', 1) END AS INTEGER) END) AS VARCHAR) FROM campaigns
) t
GROUP BY column_name, value) v
) r WHERE rank <= 10
