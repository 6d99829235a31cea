-- Rows and missing measures per county and recording month.
SELECT fips, date_trunc('month', recorded_at) AS month, count(*) AS n_rows,
       count(*) - count(CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS n_missing_area, count(*) - count(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS n_missing_value,
       count(*) - count(CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END) AS n_missing_year
FROM parcels GROUP BY 1, 2
