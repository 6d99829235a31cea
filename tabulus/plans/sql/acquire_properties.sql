-- The single-family extract: matching land-use labels, renamed, NaN as NULL.
SELECT p.parcel_id, p.recorded_at, CASE WHEN isnan(p.bedroomcnt) THEN NULL ELSE p.bedroomcnt END AS bedrooms, CASE WHEN isnan(p.bathroomcnt) THEN NULL ELSE p.bathroomcnt END AS bathrooms,
         CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END AS area, CASE WHEN isnan(p.taxvaluedollarcnt) THEN NULL ELSE p.taxvaluedollarcnt END AS tax_value, CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END AS year_built,
         CASE WHEN isnan(p.taxamount) THEN NULL ELSE p.taxamount END AS taxamount, CASE WHEN isnan(p.fips) THEN NULL ELSE p.fips END AS fips
  FROM parcels p WHERE p.landuse_type_id IN (SELECT landuse_type_id FROM landuse_types WHERE landuse_desc IN ('Single Family Residential', 'Inferred Single Family Residential'))
