-- Row count, column count, and each column's type and non-missing count.
SELECT 'parcel_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(parcel_id) AS non_null, count(*) AS n_rows, 18 AS n_columns FROM parcels
UNION ALL
SELECT 'landuse_type_id' AS column_name, 2 AS position, 'int' AS data_type, count(landuse_type_id) AS non_null, count(*) AS n_rows, 18 AS n_columns FROM parcels
UNION ALL
SELECT 'bedroomcnt' AS column_name, 3 AS position, 'double' AS data_type, count(CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS non_null, count(*) AS n_rows, 18 AS n_columns FROM parcels
UNION ALL
SELECT 'bathroomcnt' AS column_name, 4 AS position, 'double' AS data_type, count(CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS non_null, count(*) AS n_rows, 18 AS n_columns FROM parcels
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name, 5 AS position, 'double' AS data_type, count(CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS non_null, count(*) AS n_rows, 18 AS n_columns FROM parcels
UNION ALL
SELECT 'taxvaluedollarcnt' AS column_name, 6 AS position, 'double' AS data_type, count(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS non_null, count(*) AS n_rows, 18 AS n_columns FROM parcels
UNION ALL
SELECT 'yearbuilt' AS column_name, 7 AS position, 'double' AS data_type, count(CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END) AS non_null, count(*) AS n_rows, 18 AS n_columns FROM parcels
UNION ALL
SELECT 'taxamount' AS column_name, 8 AS position, 'double' AS data_type, count(CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS non_null, count(*) AS n_rows, 18 AS n_columns FROM parcels
UNION ALL
SELECT 'fips' AS column_name, 9 AS position, 'double' AS data_type, count(CASE WHEN isnan(fips) THEN NULL ELSE fips END) AS non_null, count(*) AS n_rows, 18 AS n_columns FROM parcels
UNION ALL
SELECT 'regionidzip' AS column_name, 10 AS position, 'int' AS data_type, count(regionidzip) AS non_null, count(*) AS n_rows, 18 AS n_columns FROM parcels
UNION ALL
SELECT 'lotsizesquarefeet' AS column_name, 11 AS position, 'double' AS data_type, count(CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS non_null, count(*) AS n_rows, 18 AS n_columns FROM parcels
UNION ALL
SELECT 'garagecarcnt' AS column_name, 12 AS position, 'double' AS data_type, count(CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS non_null, count(*) AS n_rows, 18 AS n_columns FROM parcels
UNION ALL
SELECT 'poolcnt' AS column_name, 13 AS position, 'double' AS data_type, count(CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS non_null, count(*) AS n_rows, 18 AS n_columns FROM parcels
UNION ALL
SELECT 'unitcnt' AS column_name, 14 AS position, 'double' AS data_type, count(CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS non_null, count(*) AS n_rows, 18 AS n_columns FROM parcels
UNION ALL
SELECT 'assessmentyear' AS column_name, 15 AS position, 'int' AS data_type, count(assessmentyear) AS non_null, count(*) AS n_rows, 18 AS n_columns FROM parcels
UNION ALL
SELECT 'propertyzoningdesc' AS column_name, 16 AS position, 'string' AS data_type, count(propertyzoningdesc) AS non_null, count(*) AS n_rows, 18 AS n_columns FROM parcels
UNION ALL
SELECT 'propertycountylandusecode' AS column_name, 17 AS position, 'string' AS data_type, count(propertycountylandusecode) AS non_null, count(*) AS n_rows, 18 AS n_columns FROM parcels
UNION ALL
SELECT 'recorded_at' AS column_name, 18 AS position, 'timestamp_ntz' AS data_type, count(recorded_at) AS non_null, count(*) AS n_rows, 18 AS n_columns FROM parcels
