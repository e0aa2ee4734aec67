-- Raw rows occurring more than once, identical in every column.
SELECT project_id, exported_at, CAST(count(*) AS BIGINT) AS copies
FROM campaigns GROUP BY project_id, name, "desc", goal, keywords, disable_communication, country, currency, deadline, state_changed_at, created_at, launched_at, backers_count, final_status, exported_at HAVING count(*) > 1
