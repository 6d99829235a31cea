-- SSE, MSE and RMSE of the model and of the mean baseline.
WITH c AS (SELECT displ AS x, CAST(hwy AS DOUBLE) AS y, year FROM car_models WHERE displ IS NOT NULL AND hwy IS NOT NULL),
fit AS (SELECT regr_slope(y, x) AS b, regr_intercept(y, x) AS a, avg(y) AS ybar, count(*) AS n FROM c),
e AS (SELECT n, b, a, sum((y - (a + b * x)) * (y - (a + b * x))) AS sse, sum((a + b * x - ybar) * (a + b * x - ybar)) AS ess, sum((y - ybar) * (y - ybar)) AS tss FROM c, fit GROUP BY n, b, a)
SELECT 'SSE' AS metric, sse AS model_error, tss AS baseline_error, sse < tss AS better_than_baseline FROM e
UNION ALL SELECT 'MSE', sse / n, tss / n, sse / n < tss / n FROM e
UNION ALL SELECT 'RMSE', sqrt(sse / n), sqrt(tss / n), sqrt(sse / n) < sqrt(tss / n) FROM e
