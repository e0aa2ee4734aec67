-- Missing, empty and blank values per raw column.
SELECT 'exported_at' AS column_name, CAST(count(*) FILTER (WHERE exported_at IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_empty, CAST(0 AS BIGINT) AS n_blank, CAST(count(*) AS BIGINT) AS n_rows FROM campaigns
UNION ALL SELECT 'project_id', CAST(count(*) FILTER (WHERE project_id IS NULL) AS BIGINT), CAST(count(*) FILTER (WHERE project_id = '') AS BIGINT), CAST(count(*) FILTER (WHERE project_id <> '' AND regexp_full_match(project_id, '[ \t\n\r\f\v]+')) AS BIGINT), CAST(count(*) AS BIGINT) FROM campaigns
UNION ALL SELECT 'name', CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT), CAST(count(*) FILTER (WHERE name = '') AS BIGINT), CAST(count(*) FILTER (WHERE name <> '' AND regexp_full_match(name, '[ \t\n\r\f\v]+')) AS BIGINT), CAST(count(*) AS BIGINT) FROM campaigns
UNION ALL SELECT 'desc', CAST(count(*) FILTER (WHERE "desc" IS NULL) AS BIGINT), CAST(count(*) FILTER (WHERE "desc" = '') AS BIGINT), CAST(count(*) FILTER (WHERE "desc" <> '' AND regexp_full_match("desc", '[ \t\n\r\f\v]+')) AS BIGINT), CAST(count(*) AS BIGINT) FROM campaigns
UNION ALL SELECT 'goal', CAST(count(*) FILTER (WHERE goal IS NULL) AS BIGINT), CAST(count(*) FILTER (WHERE goal = '') AS BIGINT), CAST(count(*) FILTER (WHERE goal <> '' AND regexp_full_match(goal, '[ \t\n\r\f\v]+')) AS BIGINT), CAST(count(*) AS BIGINT) FROM campaigns
UNION ALL SELECT 'keywords', CAST(count(*) FILTER (WHERE keywords IS NULL) AS BIGINT), CAST(count(*) FILTER (WHERE keywords = '') AS BIGINT), CAST(count(*) FILTER (WHERE keywords <> '' AND regexp_full_match(keywords, '[ \t\n\r\f\v]+')) AS BIGINT), CAST(count(*) AS BIGINT) FROM campaigns
UNION ALL SELECT 'disable_communication', CAST(count(*) FILTER (WHERE disable_communication IS NULL) AS BIGINT), CAST(count(*) FILTER (WHERE disable_communication = '') AS BIGINT), CAST(count(*) FILTER (WHERE disable_communication <> '' AND regexp_full_match(disable_communication, '[ \t\n\r\f\v]+')) AS BIGINT), CAST(count(*) AS BIGINT) FROM campaigns
UNION ALL SELECT 'country', CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT), CAST(count(*) FILTER (WHERE country = '') AS BIGINT), CAST(count(*) FILTER (WHERE country <> '' AND regexp_full_match(country, '[ \t\n\r\f\v]+')) AS BIGINT), CAST(count(*) AS BIGINT) FROM campaigns
UNION ALL SELECT 'currency', CAST(count(*) FILTER (WHERE currency IS NULL) AS BIGINT), CAST(count(*) FILTER (WHERE currency = '') AS BIGINT), CAST(count(*) FILTER (WHERE currency <> '' AND regexp_full_match(currency, '[ \t\n\r\f\v]+')) AS BIGINT), CAST(count(*) AS BIGINT) FROM campaigns
UNION ALL SELECT 'deadline', CAST(count(*) FILTER (WHERE deadline IS NULL) AS BIGINT), CAST(count(*) FILTER (WHERE deadline = '') AS BIGINT), CAST(count(*) FILTER (WHERE deadline <> '' AND regexp_full_match(deadline, '[ \t\n\r\f\v]+')) AS BIGINT), CAST(count(*) AS BIGINT) FROM campaigns
UNION ALL SELECT 'state_changed_at', CAST(count(*) FILTER (WHERE state_changed_at IS NULL) AS BIGINT), CAST(count(*) FILTER (WHERE state_changed_at = '') AS BIGINT), CAST(count(*) FILTER (WHERE state_changed_at <> '' AND regexp_full_match(state_changed_at, '[ \t\n\r\f\v]+')) AS BIGINT), CAST(count(*) AS BIGINT) FROM campaigns
UNION ALL SELECT 'created_at', CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT), CAST(count(*) FILTER (WHERE created_at = '') AS BIGINT), CAST(count(*) FILTER (WHERE created_at <> '' AND regexp_full_match(created_at, '[ \t\n\r\f\v]+')) AS BIGINT), CAST(count(*) AS BIGINT) FROM campaigns
UNION ALL SELECT 'launched_at', CAST(count(*) FILTER (WHERE launched_at IS NULL) AS BIGINT), CAST(count(*) FILTER (WHERE launched_at = '') AS BIGINT), CAST(count(*) FILTER (WHERE launched_at <> '' AND regexp_full_match(launched_at, '[ \t\n\r\f\v]+')) AS BIGINT), CAST(count(*) AS BIGINT) FROM campaigns
UNION ALL SELECT 'backers_count', CAST(count(*) FILTER (WHERE backers_count IS NULL) AS BIGINT), CAST(count(*) FILTER (WHERE backers_count = '') AS BIGINT), CAST(count(*) FILTER (WHERE backers_count <> '' AND regexp_full_match(backers_count, '[ \t\n\r\f\v]+')) AS BIGINT), CAST(count(*) AS BIGINT) FROM campaigns
UNION ALL SELECT 'final_status', CAST(count(*) FILTER (WHERE final_status IS NULL) AS BIGINT), CAST(count(*) FILTER (WHERE final_status = '') AS BIGINT), CAST(count(*) FILTER (WHERE final_status <> '' AND regexp_full_match(final_status, '[ \t\n\r\f\v]+')) AS BIGINT), CAST(count(*) AS BIGINT) FROM campaigns
