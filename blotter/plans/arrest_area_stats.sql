-- Per arrest area name: valid arrests, charge groups, mean arrestee age.
WITH crimes AS (
    SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020
), arrests AS (
    SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020
), valid_crimes AS (
    SELECT * FROM crimes WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
), valid_arrests AS (
    SELECT * FROM arrests WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
), arrest_stats AS (
    SELECT area_name AS neighborhood,
           COUNT(*) AS total_arrests,
           COUNT(DISTINCT charge_group_description) AS unique_charge_types,
           AVG(CAST(age AS DOUBLE)) AS avg_arrestee_age
    FROM valid_arrests GROUP BY area_name
)
SELECT * FROM arrest_stats
