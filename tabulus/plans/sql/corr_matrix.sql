-- Pairwise-complete Pearson correlation of every ordered pair of measures.
WITH base AS (SELECT row_number() OVER () AS rid, * FROM parcels),
long AS (
SELECT rid, 'bedroomcnt' AS c, 0 AS i, CAST(CASE WHEN isnan(CAST(bedroomcnt AS DOUBLE)) THEN NULL ELSE CAST(bedroomcnt AS DOUBLE) END AS DOUBLE) AS v FROM base
UNION ALL
SELECT rid, 'bathroomcnt' AS c, 1 AS i, CAST(CASE WHEN isnan(CAST(bathroomcnt AS DOUBLE)) THEN NULL ELSE CAST(bathroomcnt AS DOUBLE) END AS DOUBLE) AS v FROM base
UNION ALL
SELECT rid, 'calculatedfinishedsquarefeet' AS c, 2 AS i, CAST(CASE WHEN isnan(CAST(calculatedfinishedsquarefeet AS DOUBLE)) THEN NULL ELSE CAST(calculatedfinishedsquarefeet AS DOUBLE) END AS DOUBLE) AS v FROM base
UNION ALL
SELECT rid, 'taxvaluedollarcnt' AS c, 3 AS i, CAST(CASE WHEN isnan(CAST(taxvaluedollarcnt AS DOUBLE)) THEN NULL ELSE CAST(taxvaluedollarcnt AS DOUBLE) END AS DOUBLE) AS v FROM base
UNION ALL
SELECT rid, 'yearbuilt' AS c, 4 AS i, CAST(CASE WHEN isnan(CAST(yearbuilt AS DOUBLE)) THEN NULL ELSE CAST(yearbuilt AS DOUBLE) END AS DOUBLE) AS v FROM base
UNION ALL
SELECT rid, 'taxamount' AS c, 5 AS i, CAST(CASE WHEN isnan(CAST(taxamount AS DOUBLE)) THEN NULL ELSE CAST(taxamount AS DOUBLE) END AS DOUBLE) AS v FROM base
UNION ALL
SELECT rid, 'lotsizesquarefeet' AS c, 6 AS i, CAST(CASE WHEN isnan(CAST(lotsizesquarefeet AS DOUBLE)) THEN NULL ELSE CAST(lotsizesquarefeet AS DOUBLE) END AS DOUBLE) AS v FROM base
),
pairs AS (
  SELECT a.c AS x, b.c AS y, a.i AS i, b.i AS j,
         count(*) FILTER (WHERE a.v IS NOT NULL AND b.v IS NOT NULL) AS n,
         CASE WHEN count(*) FILTER (WHERE a.v IS NOT NULL AND b.v IS NOT NULL) >= 2 AND regr_sxx(b.v, a.v) > 0 AND regr_syy(b.v, a.v) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(b.v, a.v) / sqrt(regr_sxx(b.v, a.v) * regr_syy(b.v, a.v)))) END AS r
  FROM long a JOIN long b USING (rid) GROUP BY a.c, b.c, a.i, b.i
)
SELECT x, y, n, r FROM pairs
