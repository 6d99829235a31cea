-- Per county: does the value-on-area line beat the mean?
WITH rows AS (
  SELECT fips, CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END AS x, CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS y FROM parcels
), complete AS (SELECT * FROM rows WHERE x IS NOT NULL AND y IS NOT NULL),
fit AS (SELECT fips, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, avg(y) AS ybar, count(*) AS n FROM complete GROUP BY fips),
pred AS (SELECT c.fips, c.y, f.a + f.b * c.x AS yhat, f.ybar, f.n FROM complete c JOIN fit f ON c.fips IS NOT DISTINCT FROM f.fips),
s AS (SELECT fips, n, sum((y - yhat) * (y - yhat)) AS sse, sum((yhat - ybar) * (yhat - ybar)) AS ess, sum((y - ybar) * (y - ybar)) AS tss,
             var_pop(y - yhat) AS ve, var_pop(y) AS vy FROM pred GROUP BY fips, n)
, v AS (SELECT fips, sqrt(sse / n) AS rmse, sqrt(tss / n) AS baseline_rmse FROM s),
l AS (SELECT *, CASE WHEN abs(rmse - baseline_rmse) <= 1e-12 * greatest(abs(rmse), abs(baseline_rmse)) THEN 'Same as baseline' WHEN rmse < baseline_rmse THEN 'Better than baseline' ELSE 'Worse than baseline' END AS verdict FROM v)
SELECT fips, rmse, baseline_rmse, verdict, verdict = 'Better than baseline' AS better FROM l
