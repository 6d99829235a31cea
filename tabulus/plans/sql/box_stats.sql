-- Quartiles, inclusive 1.5 IQR whiskers and counts beyond them per measure.
WITH vals AS (
SELECT 'bedroomcnt' AS column_name, CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END AS v FROM parcels
UNION ALL
SELECT 'bathroomcnt' AS column_name, CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END AS v FROM parcels
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name, CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END AS v FROM parcels
UNION ALL
SELECT 'taxvaluedollarcnt' AS column_name, CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS v FROM parcels
UNION ALL
SELECT 'yearbuilt' AS column_name, CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END AS v FROM parcels
UNION ALL
SELECT 'taxamount' AS column_name, CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END AS v FROM parcels
),
q AS (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM vals GROUP BY column_name),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS flo, q3 + 1.5 * (q3 - q1) AS fhi FROM q)
SELECT f.column_name, count(v.v) AS n, f.q1, f.median, f.q3, min(v.v) FILTER (WHERE v.v >= f.flo) AS whisker_low, max(v.v) FILTER (WHERE v.v <= f.fhi) AS whisker_high,
       count(*) FILTER (WHERE v.v < f.flo) AS n_low, count(*) FILTER (WHERE v.v > f.fhi) AS n_high
FROM f JOIN vals v USING (column_name) GROUP BY f.column_name, f.q1, f.median, f.q3
