-- Non-zero entries of every document's assembled feature vector, all stages fitted on all rows.
WITH prepared AS (
SELECT project_id, exported_at, lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS name, lower(regexp_replace(replace("desc", 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS "desc", lower(regexp_replace(replace(keywords, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS keywords,
  coalesce((CASE WHEN regexp_full_match(trim(goal), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(goal), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(goal), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(goal), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(goal), '^[+-]?([0-9]*)', 1) END AS INTEGER) END), -1) AS goal,
  (CASE WHEN regexp_full_match(trim(final_status), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(final_status), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(final_status), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) END AS INTEGER) END) AS final_status,
  coalesce(CASE WHEN country = 'False' THEN currency ELSE country END, 'unknown') AS country2,
  coalesce(CASE WHEN length(currency) = 3 THEN currency END, 'unknown') AS currency2,
  coalesce(CAST(floor((CASE WHEN regexp_full_match(trim(deadline), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(deadline), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(deadline), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(deadline), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(deadline), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) / 86400) - floor((CASE WHEN regexp_full_match(trim(launched_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(launched_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(launched_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) / 86400) AS INTEGER), -1) AS days_campaign,
  coalesce(CAST(sign(((CASE WHEN regexp_full_match(trim(launched_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(launched_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(launched_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) - (CASE WHEN regexp_full_match(trim(created_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(created_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(created_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(created_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(created_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END))) * ((abs(((CASE WHEN regexp_full_match(trim(launched_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(launched_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(launched_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(launched_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END) - (CASE WHEN regexp_full_match(trim(created_at), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(created_at), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(created_at), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(created_at), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(created_at), '^[+-]?([0-9]*)', 1) END AS BIGINT) END))) * 2000 + 3600) // 7200) / 1000.0 AS DOUBLE), -1.0) AS hours_prepa,
  coalesce((lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) || ' ' || lower(regexp_replace(replace("desc", 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) || ' ' || lower(regexp_replace(replace(keywords, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))), 'unknown') AS text
FROM campaigns
WHERE (CASE WHEN regexp_full_match(trim(final_status), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(final_status), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(final_status), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) END AS INTEGER) END) IN (0, 1)
), docs AS (
  SELECT row_number() OVER () AS doc, project_id, exported_at, final_status, country2, currency2,
    days_campaign, hours_prepa, goal,
    list_filter(regexp_split_to_array(lower(regexp_replace(replace(text, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[^a-zA-Z0-9_]+'), lambda x: x <> '') AS tokens
  FROM prepared
), stops AS (SELECT list(lower(word)) AS words FROM stop_words
), fdocs AS (
  SELECT docs.*, list_filter(tokens, lambda x: NOT list_contains(stops.words, x)) AS filtered FROM docs, stops
), n_docs AS (SELECT count(*) AS n FROM fdocs
), terms AS (
  SELECT term, CAST(count(*) AS BIGINT) AS tf, CAST(count(DISTINCT doc) AS BIGINT) AS df
  FROM (SELECT doc, unnest(filtered) AS term FROM fdocs) t GROUP BY term
), vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY tf DESC, term ASC) - 1 AS INTEGER) AS index, term, tf, df
  FROM terms WHERE df >= 1 ORDER BY tf DESC, term ASC LIMIT 262144
), counts AS (
  SELECT doc, project_id, exported_at, term, CAST(count(*) AS BIGINT) AS count
  FROM (SELECT doc, project_id, exported_at, unnest(filtered) AS term FROM fdocs) t
  GROUP BY doc, project_id, exported_at, term
), country_idx AS (
  SELECT country2, row_number() OVER (ORDER BY count(*) DESC, country2 ASC) - 1 AS idx FROM prepared GROUP BY country2
), currency_idx AS (
  SELECT currency2, row_number() OVER (ORDER BY count(*) DESC, currency2 ASC) - 1 AS idx FROM prepared GROUP BY currency2
), sizes AS (
  SELECT (SELECT count(*) FROM vocab) AS v, (SELECT count(*) FROM country_idx) AS nc,
    (SELECT count(*) FROM currency_idx) AS nk
), entries AS (
  SELECT c.project_id, c.exported_at, v.index AS position, c.count * ln((n_docs.n + 1.0) / (v.df + 1.0)) AS value
  FROM counts c JOIN vocab v ON c.term = v.term, n_docs
  UNION ALL SELECT project_id, exported_at, sizes.v, CAST(days_campaign AS DOUBLE) FROM fdocs, sizes
  UNION ALL SELECT project_id, exported_at, sizes.v + 1, hours_prepa FROM fdocs, sizes
  UNION ALL SELECT project_id, exported_at, sizes.v + 2, CAST(goal AS DOUBLE) FROM fdocs, sizes
  UNION ALL SELECT f.project_id, f.exported_at, sizes.v + 3 + ci.idx, 1.0 FROM fdocs f JOIN country_idx ci USING (country2), sizes
  UNION ALL SELECT f.project_id, f.exported_at, sizes.v + 3 + sizes.nc + ki.idx, 1.0 FROM fdocs f JOIN currency_idx ki USING (currency2), sizes
)
SELECT project_id, exported_at, CAST(position AS INTEGER) AS position, CAST(value AS DOUBLE) AS value,
  CAST((SELECT v + 3 + nc + nk FROM sizes) AS INTEGER) AS width
FROM entries WHERE value <> 0
