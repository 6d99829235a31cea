-- Robust-scaled district indicators (median, interpolated IQR).
SELECT district_id, (CAST(agriculture AS DOUBLE) - (SELECT quantile_cont(CAST(agriculture AS DOUBLE), 0.5) FROM districts)) / (SELECT CASE WHEN quantile_cont(CAST(agriculture AS DOUBLE), 0.75) = quantile_cont(CAST(agriculture AS DOUBLE), 0.25) THEN 1 ELSE quantile_cont(CAST(agriculture AS DOUBLE), 0.75) - quantile_cont(CAST(agriculture AS DOUBLE), 0.25) END FROM districts) AS agriculture,
       (CAST(examination AS DOUBLE) - (SELECT quantile_cont(CAST(examination AS DOUBLE), 0.5) FROM districts)) / (SELECT CASE WHEN quantile_cont(CAST(examination AS DOUBLE), 0.75) = quantile_cont(CAST(examination AS DOUBLE), 0.25) THEN 1 ELSE quantile_cont(CAST(examination AS DOUBLE), 0.75) - quantile_cont(CAST(examination AS DOUBLE), 0.25) END FROM districts) AS examination,
       (CAST(education AS DOUBLE) - (SELECT quantile_cont(CAST(education AS DOUBLE), 0.5) FROM districts)) / (SELECT CASE WHEN quantile_cont(CAST(education AS DOUBLE), 0.75) = quantile_cont(CAST(education AS DOUBLE), 0.25) THEN 1 ELSE quantile_cont(CAST(education AS DOUBLE), 0.75) - quantile_cont(CAST(education AS DOUBLE), 0.25) END FROM districts) AS education,
       (CAST(catholic AS DOUBLE) - (SELECT quantile_cont(CAST(catholic AS DOUBLE), 0.5) FROM districts)) / (SELECT CASE WHEN quantile_cont(CAST(catholic AS DOUBLE), 0.75) = quantile_cont(CAST(catholic AS DOUBLE), 0.25) THEN 1 ELSE quantile_cont(CAST(catholic AS DOUBLE), 0.75) - quantile_cont(CAST(catholic AS DOUBLE), 0.25) END FROM districts) AS catholic,
       (CAST(infant_mortality AS DOUBLE) - (SELECT quantile_cont(CAST(infant_mortality AS DOUBLE), 0.5) FROM districts)) / (SELECT CASE WHEN quantile_cont(CAST(infant_mortality AS DOUBLE), 0.75) = quantile_cont(CAST(infant_mortality AS DOUBLE), 0.25) THEN 1 ELSE quantile_cont(CAST(infant_mortality AS DOUBLE), 0.75) - quantile_cont(CAST(infant_mortality AS DOUBLE), 0.25) END FROM districts) AS infant_mortality
FROM districts
