-- Ten-bin pair counts for the lower triangle of measures, histograms on the diagonal.
WITH raw AS (SELECT min(CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS lo0, max(CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS hi0, min(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS lo1, max(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS hi1, min(CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS lo2, max(CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS hi2, min(CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS lo3, max(CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS hi3 FROM parcels),
span AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo0, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi0, CASE WHEN lo1 = hi1 THEN lo1 - 0.5 ELSE lo1 END AS lo1, CASE WHEN lo1 = hi1 THEN hi1 + 0.5 ELSE hi1 END AS hi1, CASE WHEN lo2 = hi2 THEN lo2 - 0.5 ELSE lo2 END AS lo2, CASE WHEN lo2 = hi2 THEN hi2 + 0.5 ELSE hi2 END AS hi2, CASE WHEN lo3 = hi3 THEN lo3 - 0.5 ELSE lo3 END AS lo3, CASE WHEN lo3 = hi3 THEN hi3 + 0.5 ELSE hi3 END AS hi3 FROM raw),
binned AS (SELECT CASE WHEN CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END IS NULL OR CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END < lo0 OR CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END > hi0 THEN NULL WHEN CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END < lo0 + least(greatest(CAST(floor((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END - lo0) / ((hi0 - lo0) / 10)) AS INTEGER), 0), 9) * ((hi0 - lo0) / 10) THEN least(greatest(CAST(floor((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END - lo0) / ((hi0 - lo0) / 10)) AS INTEGER), 0), 9) WHEN least(greatest(CAST(floor((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END - lo0) / ((hi0 - lo0) / 10)) AS INTEGER), 0), 9) < 9 AND CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END >= lo0 + (least(greatest(CAST(floor((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END - lo0) / ((hi0 - lo0) / 10)) AS INTEGER), 0), 9) + 1) * ((hi0 - lo0) / 10) THEN least(greatest(CAST(floor((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END - lo0) / ((hi0 - lo0) / 10)) AS INTEGER), 0), 9) + 2 ELSE least(greatest(CAST(floor((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END - lo0) / ((hi0 - lo0) / 10)) AS INTEGER), 0), 9) + 1 END AS b0, CASE WHEN CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END IS NULL OR CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END < lo1 OR CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END > hi1 THEN NULL WHEN CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END < lo1 + least(greatest(CAST(floor((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END - lo1) / ((hi1 - lo1) / 10)) AS INTEGER), 0), 9) * ((hi1 - lo1) / 10) THEN least(greatest(CAST(floor((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END - lo1) / ((hi1 - lo1) / 10)) AS INTEGER), 0), 9) WHEN least(greatest(CAST(floor((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END - lo1) / ((hi1 - lo1) / 10)) AS INTEGER), 0), 9) < 9 AND CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END >= lo1 + (least(greatest(CAST(floor((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END - lo1) / ((hi1 - lo1) / 10)) AS INTEGER), 0), 9) + 1) * ((hi1 - lo1) / 10) THEN least(greatest(CAST(floor((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END - lo1) / ((hi1 - lo1) / 10)) AS INTEGER), 0), 9) + 2 ELSE least(greatest(CAST(floor((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END - lo1) / ((hi1 - lo1) / 10)) AS INTEGER), 0), 9) + 1 END AS b1, CASE WHEN CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END IS NULL OR CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END < lo2 OR CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END > hi2 THEN NULL WHEN CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END < lo2 + least(greatest(CAST(floor((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END - lo2) / ((hi2 - lo2) / 10)) AS INTEGER), 0), 9) * ((hi2 - lo2) / 10) THEN least(greatest(CAST(floor((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END - lo2) / ((hi2 - lo2) / 10)) AS INTEGER), 0), 9) WHEN least(greatest(CAST(floor((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END - lo2) / ((hi2 - lo2) / 10)) AS INTEGER), 0), 9) < 9 AND CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END >= lo2 + (least(greatest(CAST(floor((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END - lo2) / ((hi2 - lo2) / 10)) AS INTEGER), 0), 9) + 1) * ((hi2 - lo2) / 10) THEN least(greatest(CAST(floor((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END - lo2) / ((hi2 - lo2) / 10)) AS INTEGER), 0), 9) + 2 ELSE least(greatest(CAST(floor((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END - lo2) / ((hi2 - lo2) / 10)) AS INTEGER), 0), 9) + 1 END AS b2, CASE WHEN CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END IS NULL OR CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END < lo3 OR CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END > hi3 THEN NULL WHEN CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END < lo3 + least(greatest(CAST(floor((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END - lo3) / ((hi3 - lo3) / 10)) AS INTEGER), 0), 9) * ((hi3 - lo3) / 10) THEN least(greatest(CAST(floor((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END - lo3) / ((hi3 - lo3) / 10)) AS INTEGER), 0), 9) WHEN least(greatest(CAST(floor((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END - lo3) / ((hi3 - lo3) / 10)) AS INTEGER), 0), 9) < 9 AND CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END >= lo3 + (least(greatest(CAST(floor((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END - lo3) / ((hi3 - lo3) / 10)) AS INTEGER), 0), 9) + 1) * ((hi3 - lo3) / 10) THEN least(greatest(CAST(floor((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END - lo3) / ((hi3 - lo3) / 10)) AS INTEGER), 0), 9) + 2 ELSE least(greatest(CAST(floor((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END - lo3) / ((hi3 - lo3) / 10)) AS INTEGER), 0), 9) + 1 END AS b3 FROM parcels, span),
cells AS (
SELECT 'calculatedfinishedsquarefeet' AS x, 'calculatedfinishedsquarefeet' AS y, b0 AS x_bin, b0 AS y_bin FROM binned
UNION ALL
SELECT 'taxvaluedollarcnt' AS x, 'calculatedfinishedsquarefeet' AS y, b1 AS x_bin, b0 AS y_bin FROM binned
UNION ALL
SELECT 'taxvaluedollarcnt' AS x, 'taxvaluedollarcnt' AS y, b1 AS x_bin, b1 AS y_bin FROM binned
UNION ALL
SELECT 'taxamount' AS x, 'calculatedfinishedsquarefeet' AS y, b2 AS x_bin, b0 AS y_bin FROM binned
UNION ALL
SELECT 'taxamount' AS x, 'taxvaluedollarcnt' AS y, b2 AS x_bin, b1 AS y_bin FROM binned
UNION ALL
SELECT 'taxamount' AS x, 'taxamount' AS y, b2 AS x_bin, b2 AS y_bin FROM binned
UNION ALL
SELECT 'lotsizesquarefeet' AS x, 'calculatedfinishedsquarefeet' AS y, b3 AS x_bin, b0 AS y_bin FROM binned
UNION ALL
SELECT 'lotsizesquarefeet' AS x, 'taxvaluedollarcnt' AS y, b3 AS x_bin, b1 AS y_bin FROM binned
UNION ALL
SELECT 'lotsizesquarefeet' AS x, 'taxamount' AS y, b3 AS x_bin, b2 AS y_bin FROM binned
UNION ALL
SELECT 'lotsizesquarefeet' AS x, 'lotsizesquarefeet' AS y, b3 AS x_bin, b3 AS y_bin FROM binned
)
SELECT x, y, CAST(x_bin AS INTEGER) AS x_bin, CAST(y_bin AS INTEGER) AS y_bin, count(*) AS count FROM cells WHERE x_bin IS NOT NULL AND y_bin IS NOT NULL GROUP BY x, y, x_bin, y_bin
