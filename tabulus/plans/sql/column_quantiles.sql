-- Interpolated quartiles of value and area per county.
SELECT fips, 'taxvaluedollarcnt' AS column_name, 0.25 AS prob, quantile_cont(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, 0.25) AS value FROM parcels GROUP BY fips
UNION ALL
SELECT fips, 'taxvaluedollarcnt' AS column_name, 0.5 AS prob, quantile_cont(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, 0.5) AS value FROM parcels GROUP BY fips
UNION ALL
SELECT fips, 'taxvaluedollarcnt' AS column_name, 0.75 AS prob, quantile_cont(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, 0.75) AS value FROM parcels GROUP BY fips
UNION ALL
SELECT fips, 'calculatedfinishedsquarefeet' AS column_name, 0.25 AS prob, quantile_cont(CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END, 0.25) AS value FROM parcels GROUP BY fips
UNION ALL
SELECT fips, 'calculatedfinishedsquarefeet' AS column_name, 0.5 AS prob, quantile_cont(CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END, 0.5) AS value FROM parcels GROUP BY fips
UNION ALL
SELECT fips, 'calculatedfinishedsquarefeet' AS column_name, 0.75 AS prob, quantile_cont(CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END, 0.75) AS value FROM parcels GROUP BY fips
