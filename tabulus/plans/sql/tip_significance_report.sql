-- ESS, TSS and explained-share R-squared of the tip model and of the mean baseline.
WITH c AS (SELECT check_id, total_bill, tip FROM meal_checks WHERE total_bill IS NOT NULL AND tip IS NOT NULL),
fit AS (SELECT regr_slope(tip, total_bill) AS b, regr_intercept(tip, total_bill) AS a, avg(tip) AS ybar, count(*) AS n FROM c),
p AS (SELECT c.*, a + b * total_bill AS yhat, ybar, n FROM c, fit)
, e AS (SELECT n, sum((tip - yhat) * (tip - yhat)) AS sse, sum((yhat - ybar) * (yhat - ybar)) AS ess, sum((tip - ybar) * (tip - ybar)) AS tss FROM p GROUP BY n)
SELECT 'ESS' AS metric, ess AS model_significance FROM e
UNION ALL SELECT 'TSS', tss FROM e
UNION ALL SELECT 'R^2', CASE WHEN tss <> 0 THEN ess / tss END FROM e
UNION ALL SELECT 'ESS_baseline', 0.0 FROM e
UNION ALL SELECT 'TSS_baseline', tss FROM e
UNION ALL SELECT 'R^2_baseline', CASE WHEN tss <> 0 THEN 0.0 END FROM e
