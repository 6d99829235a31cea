-- Standardised district indicators (population std).
SELECT district_id, (CAST(agriculture AS DOUBLE) - (SELECT avg(CAST(agriculture AS DOUBLE)) FROM districts)) / (SELECT CASE WHEN stddev_pop(CAST(agriculture AS DOUBLE)) = 0 THEN 1 ELSE stddev_pop(CAST(agriculture AS DOUBLE)) END FROM districts) AS agriculture,
       (CAST(examination AS DOUBLE) - (SELECT avg(CAST(examination AS DOUBLE)) FROM districts)) / (SELECT CASE WHEN stddev_pop(CAST(examination AS DOUBLE)) = 0 THEN 1 ELSE stddev_pop(CAST(examination AS DOUBLE)) END FROM districts) AS examination,
       (CAST(education AS DOUBLE) - (SELECT avg(CAST(education AS DOUBLE)) FROM districts)) / (SELECT CASE WHEN stddev_pop(CAST(education AS DOUBLE)) = 0 THEN 1 ELSE stddev_pop(CAST(education AS DOUBLE)) END FROM districts) AS education,
       (CAST(catholic AS DOUBLE) - (SELECT avg(CAST(catholic AS DOUBLE)) FROM districts)) / (SELECT CASE WHEN stddev_pop(CAST(catholic AS DOUBLE)) = 0 THEN 1 ELSE stddev_pop(CAST(catholic AS DOUBLE)) END FROM districts) AS catholic,
       (CAST(infant_mortality AS DOUBLE) - (SELECT avg(CAST(infant_mortality AS DOUBLE)) FROM districts)) / (SELECT CASE WHEN stddev_pop(CAST(infant_mortality AS DOUBLE)) = 0 THEN 1 ELSE stddev_pop(CAST(infant_mortality AS DOUBLE)) END FROM districts) AS infant_mortality
FROM districts
