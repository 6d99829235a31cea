-- Per zip area: records with a value, mean and interpolated quartiles of the assessed value.
WITH v AS (SELECT regionidzip, CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS y FROM parcels)
SELECT regionidzip, count(y) AS n, avg(y) AS mean,
       quantile_cont(y, 0.25) AS p25, quantile_cont(y, 0.5) AS p50, quantile_cont(y, 0.75) AS p75
FROM v GROUP BY regionidzip
