-- Strict 1.5 IQR fences on area, value and lot size in turn, quartiles of the surviving rows.
WITH src AS (SELECT * REPLACE (CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END AS bedroomcnt, CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END AS bathroomcnt, CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END AS calculatedfinishedsquarefeet, CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS taxvaluedollarcnt, CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END AS yearbuilt, CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END AS taxamount, CASE WHEN isnan(fips) THEN NULL ELSE fips END AS fips, CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END AS lotsizesquarefeet, CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END AS garagecarcnt, CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END AS poolcnt, CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END AS unitcnt) FROM parcels),
f0q AS (SELECT quantile_cont(calculatedfinishedsquarefeet, 0.25) AS q1, quantile_cont(calculatedfinishedsquarefeet, 0.75) AS q3 FROM src),
f0 AS (SELECT s.* FROM src s, f0q WHERE s.calculatedfinishedsquarefeet > f0q.q1 - 1.5 * (f0q.q3 - f0q.q1) AND s.calculatedfinishedsquarefeet < f0q.q3 + 1.5 * (f0q.q3 - f0q.q1)),
f1q AS (SELECT quantile_cont(taxvaluedollarcnt, 0.25) AS q1, quantile_cont(taxvaluedollarcnt, 0.75) AS q3 FROM f0),
f1 AS (SELECT s.* FROM f0 s, f1q WHERE s.taxvaluedollarcnt > f1q.q1 - 1.5 * (f1q.q3 - f1q.q1) AND s.taxvaluedollarcnt < f1q.q3 + 1.5 * (f1q.q3 - f1q.q1)),
f2q AS (SELECT quantile_cont(lotsizesquarefeet, 0.25) AS q1, quantile_cont(lotsizesquarefeet, 0.75) AS q3 FROM f1),
f2 AS (SELECT s.* FROM f1 s, f2q WHERE s.lotsizesquarefeet > f2q.q1 - 1.5 * (f2q.q3 - f2q.q1) AND s.lotsizesquarefeet < f2q.q3 + 1.5 * (f2q.q3 - f2q.q1))
SELECT p.* FROM parcels p WHERE (p.parcel_id, p.recorded_at) IN (SELECT parcel_id, recorded_at FROM f2)
