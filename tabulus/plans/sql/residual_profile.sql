-- Spread of residuals tip - yhat across 20 bins of the actual tip.
WITH c AS (SELECT check_id, total_bill, tip FROM meal_checks WHERE total_bill IS NOT NULL AND tip IS NOT NULL),
fit AS (SELECT regr_slope(tip, total_bill) AS b, regr_intercept(tip, total_bill) AS a, avg(tip) AS ybar, count(*) AS n FROM c),
p AS (SELECT c.*, a + b * total_bill AS yhat, ybar, n FROM c, fit)
, r AS (SELECT tip, tip - yhat AS res FROM p),
rng AS (SELECT CASE WHEN min(tip) = max(tip) THEN min(tip) - 0.5 ELSE min(tip) END AS lo, CASE WHEN min(tip) = max(tip) THEN max(tip) + 0.5 ELSE max(tip) END AS hi FROM r),
b AS (SELECT CASE WHEN tip IS NULL OR tip < lo OR tip > hi THEN NULL WHEN tip < lo + least(greatest(CAST(floor((tip - lo) / ((hi - lo) / 20)) AS INTEGER), 0), 19) * ((hi - lo) / 20) THEN least(greatest(CAST(floor((tip - lo) / ((hi - lo) / 20)) AS INTEGER), 0), 19) WHEN least(greatest(CAST(floor((tip - lo) / ((hi - lo) / 20)) AS INTEGER), 0), 19) < 19 AND tip >= lo + (least(greatest(CAST(floor((tip - lo) / ((hi - lo) / 20)) AS INTEGER), 0), 19) + 1) * ((hi - lo) / 20) THEN least(greatest(CAST(floor((tip - lo) / ((hi - lo) / 20)) AS INTEGER), 0), 19) + 2 ELSE least(greatest(CAST(floor((tip - lo) / ((hi - lo) / 20)) AS INTEGER), 0), 19) + 1 END AS bin, res, lo, hi FROM r, rng)
SELECT CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * ((hi - lo) / 20) AS lower, CASE WHEN bin = 20 THEN hi ELSE lo + bin * ((hi - lo) / 20) END AS upper, count(*) AS n, avg(res) AS mean_residual, stddev_samp(res) AS std_residual FROM b WHERE bin IS NOT NULL GROUP BY bin, lo, hi
