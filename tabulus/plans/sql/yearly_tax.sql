-- Value per year of age, halves to even; NULL at age 0.
SELECT parcel_id, recorded_at,
       round_even(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END / nullif(2024 - CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END, 0), 0) AS yearly_tax
FROM parcels
