-- Gaussian kernel density of the check total on 200 grid points.
WITH v AS (SELECT total_bill AS x FROM meal_checks WHERE total_bill IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT i + 1 AS point, CASE WHEN i = 199 THEN hi + 3 * h ELSE (lo - 3 * h) + i * (((hi + 3 * h) - (lo - 3 * h)) / 199) END AS gx, n, h FROM s, range(200) t(i))
SELECT CAST(point AS INTEGER) AS point, gx AS x, sum(exp(-((gx - x) / h) * ((gx - x) / h) / 2)) / (n * h * sqrt(2 * pi())) AS density FROM g, v GROUP BY point, gx, n, h
