-- Changed versions of each project, when they held and what changed.
WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY project_id, exported_at ORDER BY name DESC NULLS LAST, "desc" DESC NULLS LAST, goal DESC NULLS LAST, keywords DESC NULLS LAST, disable_communication DESC NULLS LAST, country DESC NULLS LAST, currency DESC NULLS LAST, deadline DESC NULLS LAST, state_changed_at DESC NULLS LAST, created_at DESC NULLS LAST, launched_at DESC NULLS LAST, backers_count DESC NULLS LAST, final_status DESC NULLS LAST) AS rn FROM campaigns) t WHERE rn = 1
), c AS (
  SELECT *, row_number() OVER w AS n, concat_ws(',',
      CASE WHEN name IS DISTINCT FROM lag(name) OVER w THEN 'name' END,
      CASE WHEN "desc" IS DISTINCT FROM lag("desc") OVER w THEN 'desc' END,
      CASE WHEN goal IS DISTINCT FROM lag(goal) OVER w THEN 'goal' END,
      CASE WHEN keywords IS DISTINCT FROM lag(keywords) OVER w THEN 'keywords' END,
      CASE WHEN disable_communication IS DISTINCT FROM lag(disable_communication) OVER w THEN 'disable_communication' END,
      CASE WHEN country IS DISTINCT FROM lag(country) OVER w THEN 'country' END,
      CASE WHEN currency IS DISTINCT FROM lag(currency) OVER w THEN 'currency' END,
      CASE WHEN deadline IS DISTINCT FROM lag(deadline) OVER w THEN 'deadline' END,
      CASE WHEN state_changed_at IS DISTINCT FROM lag(state_changed_at) OVER w THEN 'state_changed_at' END,
      CASE WHEN created_at IS DISTINCT FROM lag(created_at) OVER w THEN 'created_at' END,
      CASE WHEN launched_at IS DISTINCT FROM lag(launched_at) OVER w THEN 'launched_at' END,
      CASE WHEN backers_count IS DISTINCT FROM lag(backers_count) OVER w THEN 'backers_count' END,
      CASE WHEN final_status IS DISTINCT FROM lag(final_status) OVER w THEN 'final_status' END) AS changes
  FROM v WINDOW w AS (PARTITION BY project_id ORDER BY exported_at)
), kept AS (
  SELECT *, lead(exported_at) OVER (PARTITION BY project_id ORDER BY exported_at) AS valid_to
  FROM c WHERE n = 1 OR changes != ''
)
SELECT project_id, name, "desc", goal, keywords, disable_communication, country, currency, deadline, state_changed_at, created_at, launched_at, backers_count, final_status,
  exported_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
  CASE WHEN n = 1 THEN '' ELSE changes END AS changed_columns
FROM kept
