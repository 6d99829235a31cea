-- Mean actual, fitted and baseline mileage at each displacement.
WITH c AS (SELECT displ AS x, CAST(hwy AS DOUBLE) AS y FROM car_models WHERE displ IS NOT NULL AND hwy IS NOT NULL),
fit AS (SELECT regr_slope(y, x) AS b, regr_intercept(y, x) AS a, avg(y) AS ybar FROM c)
SELECT x AS displ, count(*) AS n, avg(y) AS mean_hwy, a + b * x AS yhat, ybar AS yhat_baseline FROM c, fit GROUP BY x, a, b, ybar
