-- Categorical (at most 8 distinct values) or quantitative, per numeric extract column.
WITH extract AS (
  SELECT p.parcel_id, p.recorded_at, CASE WHEN isnan(p.bedroomcnt) THEN NULL ELSE p.bedroomcnt END AS bedrooms, CASE WHEN isnan(p.bathroomcnt) THEN NULL ELSE p.bathroomcnt END AS bathrooms,
         CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END AS area, CASE WHEN isnan(p.taxvaluedollarcnt) THEN NULL ELSE p.taxvaluedollarcnt END AS tax_value, CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END AS year_built,
         CASE WHEN isnan(p.taxamount) THEN NULL ELSE p.taxamount END AS taxamount, CASE WHEN isnan(p.fips) THEN NULL ELSE p.fips END AS fips
  FROM parcels p WHERE p.landuse_type_id IN (SELECT landuse_type_id FROM landuse_types WHERE landuse_desc IN ('Single Family Residential', 'Inferred Single Family Residential'))
),
d AS (
SELECT 'bedrooms' AS feature, count(DISTINCT bedrooms) AS n_distinct FROM extract
UNION ALL
SELECT 'bathrooms' AS feature, count(DISTINCT bathrooms) AS n_distinct FROM extract
UNION ALL
SELECT 'area' AS feature, count(DISTINCT area) AS n_distinct FROM extract
UNION ALL
SELECT 'tax_value' AS feature, count(DISTINCT tax_value) AS n_distinct FROM extract
UNION ALL
SELECT 'year_built' AS feature, count(DISTINCT year_built) AS n_distinct FROM extract
UNION ALL
SELECT 'taxamount' AS feature, count(DISTINCT taxamount) AS n_distinct FROM extract
UNION ALL
SELECT 'fips' AS feature, count(DISTINCT fips) AS n_distinct FROM extract
)
SELECT feature, n_distinct, CASE WHEN n_distinct <= 8 THEN 'categorical' ELSE 'quantitative' END AS kind FROM d
