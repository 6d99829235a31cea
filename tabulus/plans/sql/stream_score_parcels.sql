-- The streamed scores equal the same projection over the whole table (slope 150, intercept 50000).
SELECT parcel_id, recorded_at, CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END AS area, 50000.0 + 150.0 * CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END AS yhat,
       50000.0 + 150.0 * CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END - CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS residual FROM parcels
