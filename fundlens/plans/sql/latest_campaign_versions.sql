-- The latest exported row of each project.
SELECT project_id, name, "desc", goal, keywords, disable_communication, country, currency, deadline, state_changed_at, created_at, launched_at, backers_count, final_status, exported_at FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY exported_at DESC, name DESC NULLS LAST, "desc" DESC NULLS LAST, goal DESC NULLS LAST, keywords DESC NULLS LAST, disable_communication DESC NULLS LAST, country DESC NULLS LAST, currency DESC NULLS LAST, deadline DESC NULLS LAST, state_changed_at DESC NULLS LAST, created_at DESC NULLS LAST, launched_at DESC NULLS LAST, backers_count DESC NULLS LAST, final_status DESC NULLS LAST) AS rn FROM campaigns
) t WHERE rn = 1
