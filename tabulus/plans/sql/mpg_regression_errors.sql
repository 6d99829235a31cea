-- Model errors of hwy on displ against the mean baseline.
WITH c AS (SELECT displ AS x, CAST(hwy AS DOUBLE) AS y, year FROM car_models WHERE displ IS NOT NULL AND hwy IS NOT NULL),
fit AS (SELECT regr_slope(y, x) AS b, regr_intercept(y, x) AS a, avg(y) AS ybar, count(*) AS n FROM c),
e AS (SELECT n, b, a, sum((y - (a + b * x)) * (y - (a + b * x))) AS sse, sum((a + b * x - ybar) * (a + b * x - ybar)) AS ess, sum((y - ybar) * (y - ybar)) AS tss FROM c, fit GROUP BY n, b, a)
SELECT n, b AS slope, a AS intercept, sse, ess, tss, sse / n AS mse, sqrt(sse / n) AS rmse, tss AS baseline_sse, tss / n AS baseline_mse, sqrt(tss / n) AS baseline_rmse, sqrt(sse / n) < sqrt(tss / n) AS better FROM e
