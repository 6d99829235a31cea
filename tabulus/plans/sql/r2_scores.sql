-- Both R-squared kinds of a 1999 fit, scored per model year.
WITH c AS (SELECT displ AS x, CAST(hwy AS DOUBLE) AS y, year FROM car_models WHERE displ IS NOT NULL AND hwy IS NOT NULL),
fit AS (SELECT regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM c WHERE year = 1999),
p AS (SELECT year, y, a + b * x AS yhat, avg(y) OVER (PARTITION BY year) AS ybar FROM c, fit)
SELECT year, count(*) AS n,
       CASE WHEN sum((y - ybar) * (y - ybar)) <> 0 THEN sum((yhat - ybar) * (yhat - ybar)) / sum((y - ybar) * (y - ybar)) END AS r2_explained,
       CASE WHEN sum((y - ybar) * (y - ybar)) <> 0 THEN 1 - sum((y - yhat) * (y - yhat)) / sum((y - ybar) * (y - ybar)) END AS r2_standard
FROM p GROUP BY year
