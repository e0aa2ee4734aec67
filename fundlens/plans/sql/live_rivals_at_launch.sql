-- Other campaigns of the country that are live when a project launches.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY exported_at DESC, name DESC NULLS LAST, "desc" DESC NULLS LAST, goal DESC NULLS LAST, keywords DESC NULLS LAST, disable_communication DESC NULLS LAST, country DESC NULLS LAST, currency DESC NULLS LAST, deadline DESC NULLS LAST, state_changed_at DESC NULLS LAST, created_at DESC NULLS LAST, launched_at DESC NULLS LAST, backers_count DESC NULLS LAST, final_status DESC NULLS LAST) AS rn FROM campaigns) t WHERE rn = 1
), p AS (
  SELECT project_id, coalesce(CASE WHEN country = 'False' THEN currency ELSE country END, 'unknown') AS country2,
    (CASE WHEN regexp_full_match(trim(launched_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(launched_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(launched_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) AS launched_at,
    (CASE WHEN regexp_full_match(trim(deadline), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(deadline), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(deadline), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(deadline), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(deadline), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) AS ends_at
  FROM latest
), live AS (SELECT * FROM p WHERE ends_at > launched_at)
SELECT a.project_id, a.country2, a.launched_at, count(b.project_id) AS rivals
FROM live a LEFT JOIN live b ON a.country2 = b.country2 AND a.project_id != b.project_id
  AND b.launched_at <= a.launched_at AND b.ends_at > a.launched_at
GROUP BY ALL
