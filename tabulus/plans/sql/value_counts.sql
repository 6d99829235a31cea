-- Frequency of every value of every column, NULL included, ranked within the column.
WITH cells AS (
SELECT 'check_id' AS column_name, CAST(check_id AS VARCHAR) AS value FROM meal_checks
UNION ALL
SELECT 'total_bill' AS column_name, CAST(total_bill AS VARCHAR) AS value FROM meal_checks
UNION ALL
SELECT 'tip' AS column_name, CAST(tip AS VARCHAR) AS value FROM meal_checks
UNION ALL
SELECT 'sex' AS column_name, CAST(sex AS VARCHAR) AS value FROM meal_checks
UNION ALL
SELECT 'smoker' AS column_name, CAST(smoker AS VARCHAR) AS value FROM meal_checks
UNION ALL
SELECT 'day' AS column_name, CAST(day AS VARCHAR) AS value FROM meal_checks
UNION ALL
SELECT 'time' AS column_name, CAST(time AS VARCHAR) AS value FROM meal_checks
UNION ALL
SELECT 'size' AS column_name, CAST(size AS VARCHAR) AS value FROM meal_checks
),
counted AS (SELECT column_name, value, count(*) AS count FROM cells GROUP BY column_name, value)
SELECT column_name, value, count, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS LAST) AS INTEGER) AS rank_in_column FROM counted
