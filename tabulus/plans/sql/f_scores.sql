-- Univariate F-score of each measure against assessed value, with rank.
WITH base AS (
SELECT 'bedroomcnt' AS feature, 1 AS position, count(*) FILTER (WHERE CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END IS NOT NULL AND CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END IS NOT NULL AND CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END IS NOT NULL) >= 2 AND regr_sxx(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) > 0 AND regr_syy(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) / sqrt(regr_sxx(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) * regr_syy(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END)))) END AS r FROM parcels
UNION ALL
SELECT 'bathroomcnt' AS feature, 2 AS position, count(*) FILTER (WHERE CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END IS NOT NULL AND CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END IS NOT NULL AND CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END IS NOT NULL) >= 2 AND regr_sxx(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) > 0 AND regr_syy(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) / sqrt(regr_sxx(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) * regr_syy(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END)))) END AS r FROM parcels
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS feature, 3 AS position, count(*) FILTER (WHERE CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END IS NOT NULL AND CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END IS NOT NULL AND CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END IS NOT NULL) >= 2 AND regr_sxx(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) > 0 AND regr_syy(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) / sqrt(regr_sxx(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) * regr_syy(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END)))) END AS r FROM parcels
UNION ALL
SELECT 'yearbuilt' AS feature, 4 AS position, count(*) FILTER (WHERE CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END IS NOT NULL AND CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END IS NOT NULL AND CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END IS NOT NULL) >= 2 AND regr_sxx(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END) > 0 AND regr_syy(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END) / sqrt(regr_sxx(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END) * regr_syy(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END)))) END AS r FROM parcels
UNION ALL
SELECT 'taxamount' AS feature, 5 AS position, count(*) FILTER (WHERE CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END IS NOT NULL AND CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END IS NOT NULL AND CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END IS NOT NULL) >= 2 AND regr_sxx(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) > 0 AND regr_syy(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) / sqrt(regr_sxx(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) * regr_syy(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END)))) END AS r FROM parcels
UNION ALL
SELECT 'lotsizesquarefeet' AS feature, 6 AS position, count(*) FILTER (WHERE CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END IS NOT NULL AND CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END IS NOT NULL AND CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END IS NOT NULL) >= 2 AND regr_sxx(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) > 0 AND regr_syy(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) / sqrt(regr_sxx(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) * regr_syy(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END)))) END AS r FROM parcels
), scored AS (
  SELECT *, coalesce(r * r >= 1 - 1e-12, false) AS perfect FROM base
), f AS (
  SELECT *, CASE WHEN NOT perfect THEN r * r / (1 - r * r) * (n - 2) END AS f_score FROM scored
)
SELECT feature, n, r, f_score, perfect, CAST(row_number() OVER (ORDER BY perfect DESC, f_score DESC NULLS LAST, position DESC) AS INTEGER) AS rank FROM f
