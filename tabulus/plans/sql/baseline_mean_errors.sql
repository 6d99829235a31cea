-- Per county: errors of predicting the mean assessed value.
WITH v AS (SELECT fips, CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS y FROM parcels),
m AS (SELECT fips, count(y) AS n, avg(y) AS mean FROM v WHERE y IS NOT NULL GROUP BY fips)
SELECT m.fips, m.n, m.mean, sum((v.y - m.mean) * (v.y - m.mean)) AS sse, sum((v.y - m.mean) * (v.y - m.mean)) / m.n AS mse, sqrt(sum((v.y - m.mean) * (v.y - m.mean)) / m.n) AS rmse
FROM m JOIN v ON v.fips IS NOT DISTINCT FROM m.fips AND v.y IS NOT NULL GROUP BY m.fips, m.n, m.mean
