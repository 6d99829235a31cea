-- Min-max scaled bill and tip and their values returned to original units.
WITH s AS (SELECT min(total_bill) AS lb, CASE WHEN max(total_bill) = min(total_bill) THEN 1 ELSE max(total_bill) - min(total_bill) END AS sb,
                  min(tip) AS lt, CASE WHEN max(tip) = min(tip) THEN 1 ELSE max(tip) - min(tip) END AS st FROM meal_checks),
x AS (SELECT check_id, (total_bill - lb) / sb AS total_bill_scaled, (tip - lt) / st AS tip_scaled, lb, sb, lt, st FROM meal_checks, s)
SELECT check_id, total_bill_scaled, tip_scaled, total_bill_scaled * sb + lb AS total_bill_back, tip_scaled * st + lt AS tip_back FROM x
