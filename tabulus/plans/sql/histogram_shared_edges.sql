-- 25 bins of bill and tip on one shared set of edges.
WITH vals AS (
SELECT 'total_bill' AS column_name, CAST(CASE WHEN isnan(CAST(total_bill AS DOUBLE)) THEN NULL ELSE CAST(total_bill AS DOUBLE) END AS DOUBLE) AS v FROM meal_checks
UNION ALL
SELECT 'tip' AS column_name, CAST(CASE WHEN isnan(CAST(tip AS DOUBLE)) THEN NULL ELSE CAST(tip AS DOUBLE) END AS DOUBLE) AS v FROM meal_checks
),
rng AS (SELECT column_name, lo0, hi0 FROM (SELECT min(v) AS lo0, max(v) AS hi0 FROM vals), (SELECT DISTINCT column_name FROM vals)),
span AS (SELECT column_name, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM rng WHERE lo0 IS NOT NULL),
grid AS (SELECT column_name, b AS bin, lo + (b - 1) * ((hi - lo) / 25) AS lower, CASE WHEN b = 25 THEN hi ELSE lo + b * ((hi - lo) / 25) END AS upper FROM span, range(1, 26) t(b))
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin, g.lower, g.upper,
       (SELECT count(*) FROM vals v WHERE v.column_name = g.column_name AND v.v >= g.lower AND (v.v < g.upper OR (g.bin = 25 AND v.v <= g.upper))) AS count
FROM grid g
