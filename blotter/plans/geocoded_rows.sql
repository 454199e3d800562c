-- Valid rows, geocoded rows and (0, 0) placeholders per kind.
WITH crimes AS (
    SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020
), arrests AS (
    SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020
), valid_crimes AS (
    SELECT * FROM crimes WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
), valid_arrests AS (
    SELECT * FROM arrests WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
)
SELECT 'crime' AS kind, COUNT(*) AS valid_rows,
       COUNT(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS geocoded_rows,
       COUNT(*) FILTER (WHERE lat = 0 AND lon = 0) AS zero_points
FROM valid_crimes
UNION ALL
SELECT 'arrest', COUNT(*),
       COUNT(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL),
       COUNT(*) FILTER (WHERE lat = 0 AND lon = 0)
FROM valid_arrests
