-- Input, kept and rejected rows of the person filter.
WITH crimes AS (
    SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020
), arrests AS (
    SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020
), valid_crimes AS (
    SELECT * FROM crimes WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
), valid_arrests AS (
    SELECT * FROM arrests WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
)
SELECT 'crime' AS kind, (SELECT COUNT(*) FROM crimes) AS input_rows,
       (SELECT COUNT(*) FROM valid_crimes) AS kept_rows,
       (SELECT COUNT(*) FROM crimes) - (SELECT COUNT(*) FROM valid_crimes) AS rejected_rows
UNION ALL
SELECT 'arrest', (SELECT COUNT(*) FROM arrests), (SELECT COUNT(*) FROM valid_arrests),
       (SELECT COUNT(*) FROM arrests) - (SELECT COUNT(*) FROM valid_arrests)
