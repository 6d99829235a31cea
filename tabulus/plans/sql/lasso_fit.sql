-- One-predictor lasso (alpha 1) of tip on bill in closed form from population moments.
WITH c AS (SELECT total_bill AS x, tip AS y FROM meal_checks WHERE total_bill IS NOT NULL AND tip IS NOT NULL),
m AS (SELECT covar_pop(y, x) AS cxy, var_pop(x) AS vx, avg(x) AS mx, avg(y) AS my, count(*) AS n FROM c),
s AS (SELECT *, sign(cxy) * greatest(abs(cxy) - 1.0, 0) / vx AS slope FROM m)
SELECT 1.0 AS alpha, slope, my - slope * mx AS intercept, n FROM s
