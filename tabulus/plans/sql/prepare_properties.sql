-- Extract fenced on every measure in order, leak dropped, build years filled, value per year of age added.
WITH extract AS (
  SELECT p.parcel_id, p.recorded_at, CASE WHEN isnan(p.bedroomcnt) THEN NULL ELSE p.bedroomcnt END AS bedrooms, CASE WHEN isnan(p.bathroomcnt) THEN NULL ELSE p.bathroomcnt END AS bathrooms,
         CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END AS area, CASE WHEN isnan(p.taxvaluedollarcnt) THEN NULL ELSE p.taxvaluedollarcnt END AS tax_value, CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END AS year_built,
         CASE WHEN isnan(p.taxamount) THEN NULL ELSE p.taxamount END AS taxamount, CASE WHEN isnan(p.fips) THEN NULL ELSE p.fips END AS fips
  FROM parcels p WHERE p.landuse_type_id IN (SELECT landuse_type_id FROM landuse_types WHERE landuse_desc IN ('Single Family Residential', 'Inferred Single Family Residential'))
),
f0q AS (SELECT quantile_cont(bedrooms, 0.25) AS q1, quantile_cont(bedrooms, 0.75) AS q3 FROM extract),
f0 AS (SELECT s.* FROM extract s, f0q WHERE s.bedrooms > f0q.q1 - 1.5 * (f0q.q3 - f0q.q1) AND s.bedrooms < f0q.q3 + 1.5 * (f0q.q3 - f0q.q1)),
f1q AS (SELECT quantile_cont(bathrooms, 0.25) AS q1, quantile_cont(bathrooms, 0.75) AS q3 FROM f0),
f1 AS (SELECT s.* FROM f0 s, f1q WHERE s.bathrooms > f1q.q1 - 1.5 * (f1q.q3 - f1q.q1) AND s.bathrooms < f1q.q3 + 1.5 * (f1q.q3 - f1q.q1)),
f2q AS (SELECT quantile_cont(area, 0.25) AS q1, quantile_cont(area, 0.75) AS q3 FROM f1),
f2 AS (SELECT s.* FROM f1 s, f2q WHERE s.area > f2q.q1 - 1.5 * (f2q.q3 - f2q.q1) AND s.area < f2q.q3 + 1.5 * (f2q.q3 - f2q.q1)),
f3q AS (SELECT quantile_cont(tax_value, 0.25) AS q1, quantile_cont(tax_value, 0.75) AS q3 FROM f2),
f3 AS (SELECT s.* FROM f2 s, f3q WHERE s.tax_value > f3q.q1 - 1.5 * (f3q.q3 - f3q.q1) AND s.tax_value < f3q.q3 + 1.5 * (f3q.q3 - f3q.q1)),
f4q AS (SELECT quantile_cont(year_built, 0.25) AS q1, quantile_cont(year_built, 0.75) AS q3 FROM f3),
f4 AS (SELECT s.* FROM f3 s, f4q WHERE s.year_built > f4q.q1 - 1.5 * (f4q.q3 - f4q.q1) AND s.year_built < f4q.q3 + 1.5 * (f4q.q3 - f4q.q1)),
f5q AS (SELECT quantile_cont(taxamount, 0.25) AS q1, quantile_cont(taxamount, 0.75) AS q3 FROM f4),
f5 AS (SELECT s.* FROM f4 s, f5q WHERE s.taxamount > f5q.q1 - 1.5 * (f5q.q3 - f5q.q1) AND s.taxamount < f5q.q3 + 1.5 * (f5q.q3 - f5q.q1)),
f6q AS (SELECT quantile_cont(fips, 0.25) AS q1, quantile_cont(fips, 0.75) AS q3 FROM f5),
f6 AS (SELECT s.* FROM f5 s, f6q WHERE s.fips > f6q.q1 - 1.5 * (f6q.q3 - f6q.q1) AND s.fips < f6q.q3 + 1.5 * (f6q.q3 - f6q.q1)),
filled AS (SELECT * EXCLUDE (taxamount) REPLACE (coalesce(year_built, (SELECT year_built FROM (SELECT year_built, count(*) AS k FROM f6 WHERE year_built IS NOT NULL GROUP BY 1) ORDER BY k DESC, year_built ASC LIMIT 1)) AS year_built) FROM f6)
SELECT parcel_id, recorded_at, bedrooms, bathrooms, area, tax_value, year_built, fips, round_even(tax_value / nullif(2024 - year_built, 0), 0) AS yearly_tax FROM filled
