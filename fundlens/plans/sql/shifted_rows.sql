-- Rows whose country is exactly 'False'.
SELECT project_id, exported_at, country, currency FROM campaigns WHERE country = 'False'
