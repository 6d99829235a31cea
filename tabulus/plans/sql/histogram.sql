-- Five equal-width bins per measure over its own range, empty bins included.
WITH vals AS (
SELECT 'bedroomcnt' AS column_name, CAST(CASE WHEN isnan(CAST(bedroomcnt AS DOUBLE)) THEN NULL ELSE CAST(bedroomcnt AS DOUBLE) END AS DOUBLE) AS v FROM parcels
UNION ALL
SELECT 'bathroomcnt' AS column_name, CAST(CASE WHEN isnan(CAST(bathroomcnt AS DOUBLE)) THEN NULL ELSE CAST(bathroomcnt AS DOUBLE) END AS DOUBLE) AS v FROM parcels
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name, CAST(CASE WHEN isnan(CAST(calculatedfinishedsquarefeet AS DOUBLE)) THEN NULL ELSE CAST(calculatedfinishedsquarefeet AS DOUBLE) END AS DOUBLE) AS v FROM parcels
UNION ALL
SELECT 'taxvaluedollarcnt' AS column_name, CAST(CASE WHEN isnan(CAST(taxvaluedollarcnt AS DOUBLE)) THEN NULL ELSE CAST(taxvaluedollarcnt AS DOUBLE) END AS DOUBLE) AS v FROM parcels
UNION ALL
SELECT 'yearbuilt' AS column_name, CAST(CASE WHEN isnan(CAST(yearbuilt AS DOUBLE)) THEN NULL ELSE CAST(yearbuilt AS DOUBLE) END AS DOUBLE) AS v FROM parcels
UNION ALL
SELECT 'taxamount' AS column_name, CAST(CASE WHEN isnan(CAST(taxamount AS DOUBLE)) THEN NULL ELSE CAST(taxamount AS DOUBLE) END AS DOUBLE) AS v FROM parcels
),
rng AS (SELECT column_name, min(v) AS lo0, max(v) AS hi0 FROM vals GROUP BY column_name),
span AS (SELECT column_name, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM rng WHERE lo0 IS NOT NULL),
grid AS (SELECT column_name, b AS bin, lo + (b - 1) * ((hi - lo) / 5) AS lower, CASE WHEN b = 5 THEN hi ELSE lo + b * ((hi - lo) / 5) END AS upper FROM span, range(1, 6) t(b))
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin, g.lower, g.upper,
       (SELECT count(*) FROM vals v WHERE v.column_name = g.column_name AND v.v >= g.lower AND (v.v < g.upper OR (g.bin = 5 AND v.v <= g.upper))) AS count
FROM grid g
