-- Accuracy, true- and false-positive rates per model and threshold.
SELECT model, CAST(0.1 AS DOUBLE) AS threshold, avg(CAST(CAST(p > 0.1 AS INTEGER) = final_status AS DOUBLE)) AS accuracy,
  CASE WHEN count(*) FILTER (WHERE final_status = 1) > 0 THEN count(*) FILTER (WHERE p > 0.1 AND final_status = 1) / count(*) FILTER (WHERE final_status = 1) END AS tpr,
  CASE WHEN count(*) FILTER (WHERE final_status = 0) > 0 THEN count(*) FILTER (WHERE p > 0.1 AND final_status = 0) / count(*) FILTER (WHERE final_status = 0) END AS fpr
FROM campaign_scores WHERE final_status IS NOT NULL AND p IS NOT NULL GROUP BY model
UNION ALL SELECT model, CAST(0.2 AS DOUBLE) AS threshold, avg(CAST(CAST(p > 0.2 AS INTEGER) = final_status AS DOUBLE)) AS accuracy,
  CASE WHEN count(*) FILTER (WHERE final_status = 1) > 0 THEN count(*) FILTER (WHERE p > 0.2 AND final_status = 1) / count(*) FILTER (WHERE final_status = 1) END AS tpr,
  CASE WHEN count(*) FILTER (WHERE final_status = 0) > 0 THEN count(*) FILTER (WHERE p > 0.2 AND final_status = 0) / count(*) FILTER (WHERE final_status = 0) END AS fpr
FROM campaign_scores WHERE final_status IS NOT NULL AND p IS NOT NULL GROUP BY model
UNION ALL SELECT model, CAST(0.3 AS DOUBLE) AS threshold, avg(CAST(CAST(p > 0.3 AS INTEGER) = final_status AS DOUBLE)) AS accuracy,
  CASE WHEN count(*) FILTER (WHERE final_status = 1) > 0 THEN count(*) FILTER (WHERE p > 0.3 AND final_status = 1) / count(*) FILTER (WHERE final_status = 1) END AS tpr,
  CASE WHEN count(*) FILTER (WHERE final_status = 0) > 0 THEN count(*) FILTER (WHERE p > 0.3 AND final_status = 0) / count(*) FILTER (WHERE final_status = 0) END AS fpr
FROM campaign_scores WHERE final_status IS NOT NULL AND p IS NOT NULL GROUP BY model
UNION ALL SELECT model, CAST(0.4 AS DOUBLE) AS threshold, avg(CAST(CAST(p > 0.4 AS INTEGER) = final_status AS DOUBLE)) AS accuracy,
  CASE WHEN count(*) FILTER (WHERE final_status = 1) > 0 THEN count(*) FILTER (WHERE p > 0.4 AND final_status = 1) / count(*) FILTER (WHERE final_status = 1) END AS tpr,
  CASE WHEN count(*) FILTER (WHERE final_status = 0) > 0 THEN count(*) FILTER (WHERE p > 0.4 AND final_status = 0) / count(*) FILTER (WHERE final_status = 0) END AS fpr
FROM campaign_scores WHERE final_status IS NOT NULL AND p IS NOT NULL GROUP BY model
UNION ALL SELECT model, CAST(0.5 AS DOUBLE) AS threshold, avg(CAST(CAST(p > 0.5 AS INTEGER) = final_status AS DOUBLE)) AS accuracy,
  CASE WHEN count(*) FILTER (WHERE final_status = 1) > 0 THEN count(*) FILTER (WHERE p > 0.5 AND final_status = 1) / count(*) FILTER (WHERE final_status = 1) END AS tpr,
  CASE WHEN count(*) FILTER (WHERE final_status = 0) > 0 THEN count(*) FILTER (WHERE p > 0.5 AND final_status = 0) / count(*) FILTER (WHERE final_status = 0) END AS fpr
FROM campaign_scores WHERE final_status IS NOT NULL AND p IS NOT NULL GROUP BY model
UNION ALL SELECT model, CAST(0.6 AS DOUBLE) AS threshold, avg(CAST(CAST(p > 0.6 AS INTEGER) = final_status AS DOUBLE)) AS accuracy,
  CASE WHEN count(*) FILTER (WHERE final_status = 1) > 0 THEN count(*) FILTER (WHERE p > 0.6 AND final_status = 1) / count(*) FILTER (WHERE final_status = 1) END AS tpr,
  CASE WHEN count(*) FILTER (WHERE final_status = 0) > 0 THEN count(*) FILTER (WHERE p > 0.6 AND final_status = 0) / count(*) FILTER (WHERE final_status = 0) END AS fpr
FROM campaign_scores WHERE final_status IS NOT NULL AND p IS NOT NULL GROUP BY model
UNION ALL SELECT model, CAST(0.7 AS DOUBLE) AS threshold, avg(CAST(CAST(p > 0.7 AS INTEGER) = final_status AS DOUBLE)) AS accuracy,
  CASE WHEN count(*) FILTER (WHERE final_status = 1) > 0 THEN count(*) FILTER (WHERE p > 0.7 AND final_status = 1) / count(*) FILTER (WHERE final_status = 1) END AS tpr,
  CASE WHEN count(*) FILTER (WHERE final_status = 0) > 0 THEN count(*) FILTER (WHERE p > 0.7 AND final_status = 0) / count(*) FILTER (WHERE final_status = 0) END AS fpr
FROM campaign_scores WHERE final_status IS NOT NULL AND p IS NOT NULL GROUP BY model
UNION ALL SELECT model, CAST(0.8 AS DOUBLE) AS threshold, avg(CAST(CAST(p > 0.8 AS INTEGER) = final_status AS DOUBLE)) AS accuracy,
  CASE WHEN count(*) FILTER (WHERE final_status = 1) > 0 THEN count(*) FILTER (WHERE p > 0.8 AND final_status = 1) / count(*) FILTER (WHERE final_status = 1) END AS tpr,
  CASE WHEN count(*) FILTER (WHERE final_status = 0) > 0 THEN count(*) FILTER (WHERE p > 0.8 AND final_status = 0) / count(*) FILTER (WHERE final_status = 0) END AS fpr
FROM campaign_scores WHERE final_status IS NOT NULL AND p IS NOT NULL GROUP BY model
UNION ALL SELECT model, CAST(0.9 AS DOUBLE) AS threshold, avg(CAST(CAST(p > 0.9 AS INTEGER) = final_status AS DOUBLE)) AS accuracy,
  CASE WHEN count(*) FILTER (WHERE final_status = 1) > 0 THEN count(*) FILTER (WHERE p > 0.9 AND final_status = 1) / count(*) FILTER (WHERE final_status = 1) END AS tpr,
  CASE WHEN count(*) FILTER (WHERE final_status = 0) > 0 THEN count(*) FILTER (WHERE p > 0.9 AND final_status = 0) / count(*) FILTER (WHERE final_status = 0) END AS fpr
FROM campaign_scores WHERE final_status IS NOT NULL AND p IS NOT NULL GROUP BY model
