-- Each complete check with prediction, mean baseline, residuals and squares.
WITH c AS (SELECT check_id, total_bill, tip FROM meal_checks WHERE total_bill IS NOT NULL AND tip IS NOT NULL),
fit AS (SELECT regr_slope(tip, total_bill) AS b, regr_intercept(tip, total_bill) AS a, avg(tip) AS ybar, count(*) AS n FROM c),
p AS (SELECT c.*, a + b * total_bill AS yhat, ybar, n FROM c, fit)
SELECT check_id, total_bill, tip, yhat, ybar AS yhat_baseline, yhat - tip AS residual, (yhat - tip) * (yhat - tip) AS residual_sq, ybar - tip AS residual_baseline, (ybar - tip) * (ybar - tip) AS residual_baseline_sq FROM p
