-- Degree-2 expansion of agriculture, education and infant mortality.
WITH d AS (SELECT district_id, agriculture AS a, CAST(education AS DOUBLE) AS e, infant_mortality AS m FROM districts)
SELECT district_id, a, e, m, a * a AS a_sq, e * e AS e_sq, m * m AS m_sq, a * e AS a_e, a * m AS a_m, e * m AS e_m FROM d
