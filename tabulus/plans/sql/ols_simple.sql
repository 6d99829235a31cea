-- Mileage line of hwy on displ, predicted for every car.
WITH fit AS (SELECT regr_slope(CAST(hwy AS DOUBLE), displ) AS b, regr_intercept(CAST(hwy AS DOUBLE), displ) AS a FROM car_models)
SELECT vehicle_id, displ, CAST(hwy AS DOUBLE) AS hwy, a + b * displ AS yhat, b AS slope, a AS intercept FROM car_models, fit
