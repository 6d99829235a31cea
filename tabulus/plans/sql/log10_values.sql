-- Base-10 logarithms of value and lot size; NULL for missing or non-positive input.
SELECT parcel_id, recorded_at, CASE WHEN CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END > 0 THEN log10(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) END AS log_value, CASE WHEN CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END > 0 THEN log10(CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) END AS log_lot
FROM parcels
