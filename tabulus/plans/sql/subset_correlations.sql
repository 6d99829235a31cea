-- Pairwise correlations repeated for every subset of two or more district indicators.
WITH base AS (SELECT row_number() OVER () AS rid, * FROM districts),
long AS (
SELECT rid, 'fertility' AS c, 0 AS i, CAST(CASE WHEN isnan(CAST(fertility AS DOUBLE)) THEN NULL ELSE CAST(fertility AS DOUBLE) END AS DOUBLE) AS v FROM base
UNION ALL
SELECT rid, 'agriculture' AS c, 1 AS i, CAST(CASE WHEN isnan(CAST(agriculture AS DOUBLE)) THEN NULL ELSE CAST(agriculture AS DOUBLE) END AS DOUBLE) AS v FROM base
UNION ALL
SELECT rid, 'examination' AS c, 2 AS i, CAST(CASE WHEN isnan(CAST(examination AS DOUBLE)) THEN NULL ELSE CAST(examination AS DOUBLE) END AS DOUBLE) AS v FROM base
UNION ALL
SELECT rid, 'education' AS c, 3 AS i, CAST(CASE WHEN isnan(CAST(education AS DOUBLE)) THEN NULL ELSE CAST(education AS DOUBLE) END AS DOUBLE) AS v FROM base
UNION ALL
SELECT rid, 'catholic' AS c, 4 AS i, CAST(CASE WHEN isnan(CAST(catholic AS DOUBLE)) THEN NULL ELSE CAST(catholic AS DOUBLE) END AS DOUBLE) AS v FROM base
UNION ALL
SELECT rid, 'infant_mortality' AS c, 5 AS i, CAST(CASE WHEN isnan(CAST(infant_mortality AS DOUBLE)) THEN NULL ELSE CAST(infant_mortality AS DOUBLE) END AS DOUBLE) AS v FROM base
),
pairs AS (
  SELECT a.c AS x, b.c AS y, a.i AS i, b.i AS j,
         count(*) FILTER (WHERE a.v IS NOT NULL AND b.v IS NOT NULL) AS n,
         CASE WHEN count(*) FILTER (WHERE a.v IS NOT NULL AND b.v IS NOT NULL) >= 2 AND regr_sxx(b.v, a.v) > 0 AND regr_syy(b.v, a.v) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(b.v, a.v) / sqrt(regr_sxx(b.v, a.v) * regr_syy(b.v, a.v)))) END AS r
  FROM long a JOIN long b USING (rid) GROUP BY a.c, b.c, a.i, b.i
)
, masks AS (SELECT m FROM range(64) t(m) WHERE bit_count(CAST(m AS INTEGER)) >= 2),
names AS (SELECT m, string_agg(c, ',' ORDER BY i) AS subset, count(*) AS size FROM masks, (SELECT DISTINCT c, i FROM long) l WHERE (m >> i) & 1 = 1 GROUP BY m)
SELECT n.subset, CAST(n.size AS INTEGER) AS size, p.x, p.y, p.r FROM pairs p JOIN names n ON (n.m >> p.i) & 1 = 1 AND (n.m >> p.j) & 1 = 1
