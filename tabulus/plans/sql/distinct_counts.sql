-- Exact distinct non-missing values per column.
SELECT 'parcel_id' AS column_name, count(DISTINCT parcel_id) AS n_distinct FROM parcels
UNION ALL
SELECT 'landuse_type_id' AS column_name, count(DISTINCT landuse_type_id) AS n_distinct FROM parcels
UNION ALL
SELECT 'bedroomcnt' AS column_name, count(DISTINCT CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS n_distinct FROM parcels
UNION ALL
SELECT 'bathroomcnt' AS column_name, count(DISTINCT CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS n_distinct FROM parcels
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name, count(DISTINCT CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS n_distinct FROM parcels
UNION ALL
SELECT 'taxvaluedollarcnt' AS column_name, count(DISTINCT CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS n_distinct FROM parcels
UNION ALL
SELECT 'yearbuilt' AS column_name, count(DISTINCT CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END) AS n_distinct FROM parcels
UNION ALL
SELECT 'taxamount' AS column_name, count(DISTINCT CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS n_distinct FROM parcels
UNION ALL
SELECT 'fips' AS column_name, count(DISTINCT CASE WHEN isnan(fips) THEN NULL ELSE fips END) AS n_distinct FROM parcels
UNION ALL
SELECT 'regionidzip' AS column_name, count(DISTINCT regionidzip) AS n_distinct FROM parcels
UNION ALL
SELECT 'lotsizesquarefeet' AS column_name, count(DISTINCT CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS n_distinct FROM parcels
UNION ALL
SELECT 'garagecarcnt' AS column_name, count(DISTINCT CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END) AS n_distinct FROM parcels
UNION ALL
SELECT 'poolcnt' AS column_name, count(DISTINCT CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END) AS n_distinct FROM parcels
UNION ALL
SELECT 'unitcnt' AS column_name, count(DISTINCT CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END) AS n_distinct FROM parcels
UNION ALL
SELECT 'assessmentyear' AS column_name, count(DISTINCT assessmentyear) AS n_distinct FROM parcels
UNION ALL
SELECT 'propertyzoningdesc' AS column_name, count(DISTINCT propertyzoningdesc) AS n_distinct FROM parcels
UNION ALL
SELECT 'propertycountylandusecode' AS column_name, count(DISTINCT propertycountylandusecode) AS n_distinct FROM parcels
UNION ALL
SELECT 'recorded_at' AS column_name, count(DISTINCT recorded_at) AS n_distinct FROM parcels
