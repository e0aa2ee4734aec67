-- Repaired country and validated currency per raw row.
SELECT project_id, exported_at,
  CASE WHEN country = 'False' THEN currency ELSE country END AS country2,
  CASE WHEN length(currency) = 3 THEN currency END AS currency2
FROM campaigns
