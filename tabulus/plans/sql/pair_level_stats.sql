-- Quantitative values per level of each categorical car measure.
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
), kinds AS (
SELECT 'displ' AS feature, CASE WHEN count(DISTINCT displ) <= 8 THEN 'categorical' ELSE 'quantitative' END AS kind FROM car_models
UNION ALL
SELECT 'year' AS feature, CASE WHEN count(DISTINCT year) <= 8 THEN 'categorical' ELSE 'quantitative' END AS kind FROM car_models
UNION ALL
SELECT 'cyl' AS feature, CASE WHEN count(DISTINCT cyl) <= 8 THEN 'categorical' ELSE 'quantitative' END AS kind FROM car_models
UNION ALL
SELECT 'cty' AS feature, CASE WHEN count(DISTINCT cty) <= 8 THEN 'categorical' ELSE 'quantitative' END AS kind FROM car_models
UNION ALL
SELECT 'hwy' AS feature, CASE WHEN count(DISTINCT hwy) <= 8 THEN 'categorical' ELSE 'quantitative' END AS kind FROM car_models
),
cq AS (SELECT a.rid, a.c AS cat, b.c AS quant, a.v AS level, b.v AS y FROM long a JOIN long b USING (rid) JOIN kinds ka ON ka.feature = a.c JOIN kinds kb ON kb.feature = b.c WHERE ka.kind = 'categorical' AND kb.kind = 'quantitative')
SELECT cat, quant, level, count(y) AS n, avg(y) AS mean, min(y) AS min, max(y) AS max FROM cq WHERE level IS NOT NULL GROUP BY cat, quant, level
