-- The first twenty raw rows by project and export time.
SELECT * FROM campaigns ORDER BY project_id, exported_at LIMIT 20
