-- Crimes with a matching arrest against crimes whose case status says arrest.
WITH arrested AS (
    SELECT DISTINCT report_id FROM (SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020)
    WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
), crimes AS (
    SELECT area_name, report_id IS NOT NULL AS hit, COALESCE(status IN ('AA', 'JA'), false) AS closed
    FROM (SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020) LEFT JOIN arrested ON report_id = dr_no
    WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
)
SELECT area_name AS area, COUNT(*) AS crimes, COUNT(*) FILTER (hit) AS matched,
    COUNT(*) FILTER (closed) AS arrest_status, COUNT(*) FILTER (hit AND closed) AS both
FROM crimes GROUP BY area_name
