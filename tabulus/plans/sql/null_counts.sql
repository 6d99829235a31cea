-- Missing values (NULL, or NaN in floating columns) per column.
SELECT 'parcel_id' AS column_name, count(*) - count(parcel_id) AS n_missing FROM parcels
UNION ALL
SELECT 'landuse_type_id' AS column_name, count(*) - count(landuse_type_id) AS n_missing FROM parcels
UNION ALL
SELECT 'bedroomcnt' AS column_name, count(*) - count(CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS n_missing FROM parcels
UNION ALL
SELECT 'bathroomcnt' AS column_name, count(*) - count(CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS n_missing FROM parcels
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name, count(*) - count(CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS n_missing FROM parcels
UNION ALL
SELECT 'taxvaluedollarcnt' AS column_name, count(*) - count(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS n_missing FROM parcels
UNION ALL
SELECT 'yearbuilt' AS column_name, count(*) - count(CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END) AS n_missing FROM parcels
UNION ALL
SELECT 'taxamount' AS column_name, count(*) - count(CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS n_missing FROM parcels
UNION ALL
SELECT 'fips' AS column_name, count(*) - count(CASE WHEN isnan(fips) THEN NULL ELSE fips END) AS n_missing FROM parcels
UNION ALL
SELECT 'regionidzip' AS column_name, count(*) - count(regionidzip) AS n_missing FROM parcels
UNION ALL
SELECT 'lotsizesquarefeet' AS column_name, count(*) - count(CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS n_missing FROM parcels
UNION ALL
SELECT 'garagecarcnt' AS column_name, count(*) - count(CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS n_missing FROM parcels
UNION ALL
SELECT 'poolcnt' AS column_name, count(*) - count(CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS n_missing FROM parcels
UNION ALL
SELECT 'unitcnt' AS column_name, count(*) - count(CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS n_missing FROM parcels
UNION ALL
SELECT 'assessmentyear' AS column_name, count(*) - count(assessmentyear) AS n_missing FROM parcels
UNION ALL
SELECT 'propertyzoningdesc' AS column_name, count(*) - count(propertyzoningdesc) AS n_missing FROM parcels
UNION ALL
SELECT 'propertycountylandusecode' AS column_name, count(*) - count(propertycountylandusecode) AS n_missing FROM parcels
UNION ALL
SELECT 'recorded_at' AS column_name, count(*) - count(recorded_at) AS n_missing FROM parcels
