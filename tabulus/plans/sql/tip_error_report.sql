-- SSE, MSE, RMSE of the tip model and of the mean baseline, with model-minus-baseline deltas.
WITH c AS (SELECT check_id, total_bill, tip FROM meal_checks WHERE total_bill IS NOT NULL AND tip IS NOT NULL),
fit AS (SELECT regr_slope(tip, total_bill) AS b, regr_intercept(tip, total_bill) AS a, avg(tip) AS ybar, count(*) AS n FROM c),
p AS (SELECT c.*, a + b * total_bill AS yhat, ybar, n FROM c, fit)
, e AS (SELECT n, sum((tip - yhat) * (tip - yhat)) AS sse, sum((yhat - ybar) * (yhat - ybar)) AS ess, sum((tip - ybar) * (tip - ybar)) AS tss FROM p GROUP BY n)
SELECT 'SSE' AS metric, sse AS model_error, sse - tss AS error_delta FROM e
UNION ALL SELECT 'MSE', sse / n, sse / n - tss / n FROM e
UNION ALL SELECT 'RMSE', sqrt(sse / n), sqrt(sse / n) - sqrt(tss / n) FROM e
UNION ALL SELECT 'SSE_baseline', tss, NULL FROM e
UNION ALL SELECT 'MSE_baseline', tss / n, NULL FROM e
UNION ALL SELECT 'RMSE_baseline', sqrt(tss / n), NULL FROM e
