-- Count, mean, sample std, min, interpolated quartiles, max and range per numeric column.
SELECT 'parcel_id' AS column_name, count(CAST(parcel_id AS DOUBLE)) AS count, avg(CAST(parcel_id AS DOUBLE)) AS mean, stddev_samp(CAST(parcel_id AS DOUBLE)) AS std, min(CAST(parcel_id AS DOUBLE)) AS min, quantile_cont(CAST(parcel_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(parcel_id AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(parcel_id AS DOUBLE), 0.75) AS p75, max(CAST(parcel_id AS DOUBLE)) AS max, max(CAST(parcel_id AS DOUBLE)) - min(CAST(parcel_id AS DOUBLE)) AS range FROM parcels
UNION ALL
SELECT 'landuse_type_id' AS column_name, count(CAST(landuse_type_id AS DOUBLE)) AS count, avg(CAST(landuse_type_id AS DOUBLE)) AS mean, stddev_samp(CAST(landuse_type_id AS DOUBLE)) AS std, min(CAST(landuse_type_id AS DOUBLE)) AS min, quantile_cont(CAST(landuse_type_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(landuse_type_id AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(landuse_type_id AS DOUBLE), 0.75) AS p75, max(CAST(landuse_type_id AS DOUBLE)) AS max, max(CAST(landuse_type_id AS DOUBLE)) - min(CAST(landuse_type_id AS DOUBLE)) AS range FROM parcels
UNION ALL
SELECT 'bedroomcnt' AS column_name, count(CAST(CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END AS DOUBLE)) AS count, avg(CAST(CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END AS DOUBLE)) AS std, min(CAST(CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END AS DOUBLE)) AS min, quantile_cont(CAST(CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END AS DOUBLE), 0.75) AS p75, max(CAST(CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END AS DOUBLE)) AS max, max(CAST(CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END AS DOUBLE)) - min(CAST(CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END AS DOUBLE)) AS range FROM parcels
UNION ALL
SELECT 'bathroomcnt' AS column_name, count(CAST(CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END AS DOUBLE)) AS count, avg(CAST(CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END AS DOUBLE)) AS std, min(CAST(CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END AS DOUBLE)) AS min, quantile_cont(CAST(CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END AS DOUBLE), 0.75) AS p75, max(CAST(CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END AS DOUBLE)) AS max, max(CAST(CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END AS DOUBLE)) - min(CAST(CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END AS DOUBLE)) AS range FROM parcels
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name, count(CAST(CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END AS DOUBLE)) AS count, avg(CAST(CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END AS DOUBLE)) AS std, min(CAST(CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END AS DOUBLE)) AS min, quantile_cont(CAST(CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END AS DOUBLE), 0.75) AS p75, max(CAST(CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END AS DOUBLE)) AS max, max(CAST(CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END AS DOUBLE)) - min(CAST(CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END AS DOUBLE)) AS range FROM parcels
UNION ALL
SELECT 'taxvaluedollarcnt' AS column_name, count(CAST(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS DOUBLE)) AS count, avg(CAST(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS DOUBLE)) AS std, min(CAST(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS DOUBLE)) AS min, quantile_cont(CAST(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS DOUBLE), 0.75) AS p75, max(CAST(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS DOUBLE)) AS max, max(CAST(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS DOUBLE)) - min(CAST(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS DOUBLE)) AS range FROM parcels
UNION ALL
SELECT 'yearbuilt' AS column_name, count(CAST(CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END AS DOUBLE)) AS count, avg(CAST(CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END AS DOUBLE)) AS std, min(CAST(CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END AS DOUBLE)) AS min, quantile_cont(CAST(CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END AS DOUBLE), 0.75) AS p75, max(CAST(CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END AS DOUBLE)) AS max, max(CAST(CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END AS DOUBLE)) - min(CAST(CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END AS DOUBLE)) AS range FROM parcels
UNION ALL
SELECT 'taxamount' AS column_name, count(CAST(CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END AS DOUBLE)) AS count, avg(CAST(CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END AS DOUBLE)) AS std, min(CAST(CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END AS DOUBLE)) AS min, quantile_cont(CAST(CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END AS DOUBLE), 0.75) AS p75, max(CAST(CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END AS DOUBLE)) AS max, max(CAST(CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END AS DOUBLE)) - min(CAST(CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END AS DOUBLE)) AS range FROM parcels
UNION ALL
SELECT 'fips' AS column_name, count(CAST(CASE WHEN isnan(fips) THEN NULL ELSE fips END AS DOUBLE)) AS count, avg(CAST(CASE WHEN isnan(fips) THEN NULL ELSE fips END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN isnan(fips) THEN NULL ELSE fips END AS DOUBLE)) AS std, min(CAST(CASE WHEN isnan(fips) THEN NULL ELSE fips END AS DOUBLE)) AS min, quantile_cont(CAST(CASE WHEN isnan(fips) THEN NULL ELSE fips END AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(CASE WHEN isnan(fips) THEN NULL ELSE fips END AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(CASE WHEN isnan(fips) THEN NULL ELSE fips END AS DOUBLE), 0.75) AS p75, max(CAST(CASE WHEN isnan(fips) THEN NULL ELSE fips END AS DOUBLE)) AS max, max(CAST(CASE WHEN isnan(fips) THEN NULL ELSE fips END AS DOUBLE)) - min(CAST(CASE WHEN isnan(fips) THEN NULL ELSE fips END AS DOUBLE)) AS range FROM parcels
UNION ALL
SELECT 'regionidzip' AS column_name, count(CAST(regionidzip AS DOUBLE)) AS count, avg(CAST(regionidzip AS DOUBLE)) AS mean, stddev_samp(CAST(regionidzip AS DOUBLE)) AS std, min(CAST(regionidzip AS DOUBLE)) AS min, quantile_cont(CAST(regionidzip AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(regionidzip AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(regionidzip AS DOUBLE), 0.75) AS p75, max(CAST(regionidzip AS DOUBLE)) AS max, max(CAST(regionidzip AS DOUBLE)) - min(CAST(regionidzip AS DOUBLE)) AS range FROM parcels
UNION ALL
SELECT 'lotsizesquarefeet' AS column_name, count(CAST(CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END AS DOUBLE)) AS count, avg(CAST(CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END AS DOUBLE)) AS std, min(CAST(CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END AS DOUBLE)) AS min, quantile_cont(CAST(CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END AS DOUBLE), 0.75) AS p75, max(CAST(CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END AS DOUBLE)) AS max, max(CAST(CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END AS DOUBLE)) - min(CAST(CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END AS DOUBLE)) AS range FROM parcels
UNION ALL
SELECT 'garagecarcnt' AS column_name, count(CAST(CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END AS DOUBLE)) AS count, avg(CAST(CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END AS DOUBLE)) AS std, min(CAST(CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END AS DOUBLE)) AS min, quantile_cont(CAST(CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END AS DOUBLE), 0.75) AS p75, max(CAST(CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END AS DOUBLE)) AS max, max(CAST(CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END AS DOUBLE)) - min(CAST(CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END AS DOUBLE)) AS range FROM parcels
UNION ALL
SELECT 'poolcnt' AS column_name, count(CAST(CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END AS DOUBLE)) AS count, avg(CAST(CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END AS DOUBLE)) AS std, min(CAST(CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END AS DOUBLE)) AS min, quantile_cont(CAST(CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END AS DOUBLE), 0.75) AS p75, max(CAST(CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END AS DOUBLE)) AS max, max(CAST(CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END AS DOUBLE)) - min(CAST(CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END AS DOUBLE)) AS range FROM parcels
UNION ALL
SELECT 'unitcnt' AS column_name, count(CAST(CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END AS DOUBLE)) AS count, avg(CAST(CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END AS DOUBLE)) AS std, min(CAST(CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END AS DOUBLE)) AS min, quantile_cont(CAST(CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END AS DOUBLE), 0.75) AS p75, max(CAST(CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END AS DOUBLE)) AS max, max(CAST(CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END AS DOUBLE)) - min(CAST(CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END AS DOUBLE)) AS range FROM parcels
UNION ALL
SELECT 'assessmentyear' AS column_name, count(CAST(assessmentyear AS DOUBLE)) AS count, avg(CAST(assessmentyear AS DOUBLE)) AS mean, stddev_samp(CAST(assessmentyear AS DOUBLE)) AS std, min(CAST(assessmentyear AS DOUBLE)) AS min, quantile_cont(CAST(assessmentyear AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(assessmentyear AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(assessmentyear AS DOUBLE), 0.75) AS p75, max(CAST(assessmentyear AS DOUBLE)) AS max, max(CAST(assessmentyear AS DOUBLE)) - min(CAST(assessmentyear AS DOUBLE)) AS range FROM parcels
