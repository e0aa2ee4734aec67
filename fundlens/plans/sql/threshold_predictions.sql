-- Predicted outcome per delivered score by each model's decision rule.
SELECT project_id, model, scored_at, final_status, p, CASE WHEN p IS NULL THEN NULL WHEN model = 'logreg_text' THEN CAST(p > 0.3 AS INTEGER) ELSE CAST(p > 0.5 AS INTEGER) END AS prediction FROM campaign_scores
