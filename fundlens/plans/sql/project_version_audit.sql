-- Re-export audit per project: versions, span, latest label, label changes.
WITH v AS (
  SELECT project_id, exported_at, (CASE WHEN regexp_full_match(trim(final_status), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(final_status), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(final_status), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(final_status), '^[+-]?([0-9]*)', 1) END AS INTEGER) END) AS label, count(*) AS rows FROM campaigns GROUP BY 1, 2, 3
), latest AS (
  SELECT project_id, label AS latest_label FROM (
    SELECT project_id, label, row_number() OVER (PARTITION BY project_id
      ORDER BY exported_at DESC, label DESC NULLS LAST) AS rn FROM v) t
  WHERE rn = 1
)
SELECT project_id, CAST(sum(rows) AS BIGINT) AS n_rows, CAST(count(DISTINCT exported_at) AS BIGINT) AS n_versions,
  min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at,
  any_value(latest.latest_label) AS latest_label,
  count(DISTINCT coalesce(CAST(label AS VARCHAR), 'missing')) > 1 AS label_changed
FROM v JOIN latest USING (project_id) GROUP BY project_id
