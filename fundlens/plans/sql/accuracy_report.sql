-- Accuracy and error per model.
SELECT model, CAST(count(*) AS BIGINT) AS n, avg(CAST(prediction = final_status AS DOUBLE)) AS accuracy,
  1 - avg(CAST(prediction = final_status AS DOUBLE)) AS test_error, CAST(any_value(threshold) AS DOUBLE) AS threshold
FROM (SELECT model, final_status, p, CASE WHEN p IS NULL THEN NULL WHEN model = 'logreg_text' THEN CAST(p > 0.3 AS INTEGER) ELSE CAST(p > 0.5 AS INTEGER) END AS prediction, CASE WHEN model = 'logreg_text' THEN 0.3 ELSE 0.5 END AS threshold FROM campaign_scores WHERE final_status IS NOT NULL AND p IS NOT NULL) e GROUP BY model
