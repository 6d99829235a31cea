-- Every ordered pair of car measures with kinds, flags, pair size and correlation.
WITH base AS (SELECT row_number() OVER () AS rid, * FROM car_models),
long AS (
SELECT rid, 'displ' AS c, 0 AS i, CAST(CASE WHEN isnan(CAST(displ AS DOUBLE)) THEN NULL ELSE CAST(displ AS DOUBLE) END AS DOUBLE) AS v FROM base
UNION ALL
SELECT rid, 'year' AS c, 1 AS i, CAST(CASE WHEN isnan(CAST(year AS DOUBLE)) THEN NULL ELSE CAST(year AS DOUBLE) END AS DOUBLE) AS v FROM base
UNION ALL
SELECT rid, 'cyl' AS c, 2 AS i, CAST(CASE WHEN isnan(CAST(cyl AS DOUBLE)) THEN NULL ELSE CAST(cyl AS DOUBLE) END AS DOUBLE) AS v FROM base
UNION ALL
SELECT rid, 'cty' AS c, 3 AS i, CAST(CASE WHEN isnan(CAST(cty AS DOUBLE)) THEN NULL ELSE CAST(cty AS DOUBLE) END AS DOUBLE) AS v FROM base
UNION ALL
SELECT rid, 'hwy' AS c, 4 AS i, CAST(CASE WHEN isnan(CAST(hwy AS DOUBLE)) THEN NULL ELSE CAST(hwy AS DOUBLE) END AS DOUBLE) AS v FROM base
),
pairs AS (
  SELECT a.c AS x, b.c AS y, a.i AS i, b.i AS j,
         count(*) FILTER (WHERE a.v IS NOT NULL AND b.v IS NOT NULL) AS n,
         CASE WHEN count(*) FILTER (WHERE a.v IS NOT NULL AND b.v IS NOT NULL) >= 2 AND regr_sxx(b.v, a.v) > 0 AND regr_syy(b.v, a.v) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(b.v, a.v) / sqrt(regr_sxx(b.v, a.v) * regr_syy(b.v, a.v)))) END AS r
  FROM long a JOIN long b USING (rid) GROUP BY a.c, b.c, a.i, b.i
)
, kinds AS (
SELECT 'displ' AS feature, CASE WHEN count(DISTINCT displ) <= 8 THEN 'categorical' ELSE 'quantitative' END AS kind FROM car_models
UNION ALL
SELECT 'year' AS feature, CASE WHEN count(DISTINCT year) <= 8 THEN 'categorical' ELSE 'quantitative' END AS kind FROM car_models
UNION ALL
SELECT 'cyl' AS feature, CASE WHEN count(DISTINCT cyl) <= 8 THEN 'categorical' ELSE 'quantitative' END AS kind FROM car_models
UNION ALL
SELECT 'cty' AS feature, CASE WHEN count(DISTINCT cty) <= 8 THEN 'categorical' ELSE 'quantitative' END AS kind FROM car_models
UNION ALL
SELECT 'hwy' AS feature, CASE WHEN count(DISTINCT hwy) <= 8 THEN 'categorical' ELSE 'quantitative' END AS kind FROM car_models
)
SELECT p.x, p.y, kx.kind AS kind_x, ky.kind AS kind_y, p.i < p.j AS is_unique, kx.kind = 'categorical' AND ky.kind = 'quantitative' AS is_cat_quant, p.n, p.r
FROM pairs p JOIN kinds kx ON kx.feature = p.x JOIN kinds ky ON ky.feature = p.y WHERE p.i <> p.j
