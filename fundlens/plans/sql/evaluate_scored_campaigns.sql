-- Last score of each project against its latest outcome.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY exported_at DESC, name DESC NULLS LAST, "desc" DESC NULLS LAST, goal DESC NULLS LAST, keywords DESC NULLS LAST, disable_communication DESC NULLS LAST, country DESC NULLS LAST, currency DESC NULLS LAST, deadline DESC NULLS LAST, state_changed_at DESC NULLS LAST, created_at DESC NULLS LAST, launched_at DESC NULLS LAST, backers_count DESC NULLS LAST, final_status DESC NULLS LAST) AS rn FROM campaigns) t WHERE rn = 1
), s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, project_id ORDER BY scored_at DESC, p DESC NULLS LAST) AS rn
                 FROM campaign_scores) t WHERE rn = 1
), j AS (
  SELECT s.model, s.project_id, s.p, (CASE WHEN regexp_full_match(trim(latest.final_status), '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(trim(latest.final_status), '[0-9]') THEN TRY_CAST(CASE WHEN starts_with(trim(latest.final_status), '-') THEN '-' ELSE '' END || CASE WHEN regexp_extract(trim(latest.final_status), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(latest.final_status), '^[+-]?([0-9]*)', 1) END AS INTEGER) END) AS outcome
  FROM s LEFT JOIN latest USING (project_id)
), e AS (SELECT * FROM j WHERE p IS NOT NULL AND outcome IN (0, 1)),
auc AS (
  SELECT a.model, avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS auc
  FROM e a JOIN e b ON a.model = b.model AND a.outcome = 1 AND b.outcome = 0 GROUP BY 1
), acc AS (
  SELECT model, count(*) AS n_evaluated,
    avg(CASE WHEN (p > CASE WHEN model = 'logreg_text' THEN 0.3 ELSE 0.5 END) = (outcome = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM e GROUP BY 1
)
SELECT n.model, n.n_projects, coalesce(acc.n_evaluated, 0) AS n_evaluated, acc.accuracy, auc.auc
FROM (SELECT model, count(*) AS n_projects FROM j GROUP BY 1) n LEFT JOIN acc USING (model) LEFT JOIN auc USING (model)
