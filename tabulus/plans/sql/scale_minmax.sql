-- Min-max scaled district indicators.
SELECT district_id, (CAST(agriculture AS DOUBLE) - (SELECT min(CAST(agriculture AS DOUBLE)) FROM districts)) / (SELECT CASE WHEN max(CAST(agriculture AS DOUBLE)) = min(CAST(agriculture AS DOUBLE)) THEN 1 ELSE max(CAST(agriculture AS DOUBLE)) - min(CAST(agriculture AS DOUBLE)) END FROM districts) AS agriculture,
       (CAST(examination AS DOUBLE) - (SELECT min(CAST(examination AS DOUBLE)) FROM districts)) / (SELECT CASE WHEN max(CAST(examination AS DOUBLE)) = min(CAST(examination AS DOUBLE)) THEN 1 ELSE max(CAST(examination AS DOUBLE)) - min(CAST(examination AS DOUBLE)) END FROM districts) AS examination,
       (CAST(education AS DOUBLE) - (SELECT min(CAST(education AS DOUBLE)) FROM districts)) / (SELECT CASE WHEN max(CAST(education AS DOUBLE)) = min(CAST(education AS DOUBLE)) THEN 1 ELSE max(CAST(education AS DOUBLE)) - min(CAST(education AS DOUBLE)) END FROM districts) AS education,
       (CAST(catholic AS DOUBLE) - (SELECT min(CAST(catholic AS DOUBLE)) FROM districts)) / (SELECT CASE WHEN max(CAST(catholic AS DOUBLE)) = min(CAST(catholic AS DOUBLE)) THEN 1 ELSE max(CAST(catholic AS DOUBLE)) - min(CAST(catholic AS DOUBLE)) END FROM districts) AS catholic,
       (CAST(infant_mortality AS DOUBLE) - (SELECT min(CAST(infant_mortality AS DOUBLE)) FROM districts)) / (SELECT CASE WHEN max(CAST(infant_mortality AS DOUBLE)) = min(CAST(infant_mortality AS DOUBLE)) THEN 1 ELSE max(CAST(infant_mortality AS DOUBLE)) - min(CAST(infant_mortality AS DOUBLE)) END FROM districts) AS infant_mortality
FROM districts
