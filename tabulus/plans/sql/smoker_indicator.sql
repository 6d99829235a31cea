-- Exact-label 0/1 indicators; NULL gives 0.
SELECT check_id,
       CASE WHEN smoker = 'Yes' THEN 1 ELSE 0 END AS is_smoker,
       CASE WHEN time = 'Dinner' THEN 1 ELSE 0 END AS is_dinner,
       CASE WHEN sex = 'Female' THEN 1 ELSE 0 END AS is_female
FROM meal_checks
