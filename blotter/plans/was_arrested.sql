-- One row per valid crime with its arrest flag.
WITH crimes AS (
    SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020
), arrests AS (
    SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020
), valid_crimes AS (
    SELECT * FROM crimes WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
), valid_arrests AS (
    SELECT * FROM arrests WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
)
SELECT dr_no, COALESCE(dr_no IN (SELECT report_id FROM valid_arrests), false) AS wasArrested
FROM valid_crimes
