-- Raw rows without the post-outcome columns and the unused flag.
SELECT project_id, name, "desc", goal, keywords, country, currency, deadline, created_at, launched_at,
  final_status, exported_at
FROM campaigns
