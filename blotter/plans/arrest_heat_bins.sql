-- Geocoded valid arrests per rounded spot.
WITH crimes AS (
    SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020
), arrests AS (
    SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020
), valid_crimes AS (
    SELECT * FROM crimes WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
), valid_arrests AS (
    SELECT * FROM arrests WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
)
SELECT round(lat * 10000) / 10000 AS lat, round(lon * 10000) / 10000 AS lon, COUNT(*) AS weight
FROM valid_arrests WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
