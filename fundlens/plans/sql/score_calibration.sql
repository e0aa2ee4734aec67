-- Mean score against observed success per probability band.
SELECT model, CAST(least(floor(p * 10), 9) AS INTEGER) AS band, CAST(count(*) AS BIGINT) AS n, avg(p) AS mean_p,
  avg(CAST(final_status AS DOUBLE)) AS success_rate
FROM campaign_scores WHERE final_status IS NOT NULL AND p IS NOT NULL GROUP BY 1, 2
