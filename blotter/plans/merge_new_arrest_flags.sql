-- Crimes flagged by the current arrest extract but not by the older one.
WITH valid_crimes AS (
    SELECT * FROM (SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020)
    WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
), older AS (
    SELECT report_id FROM arrest_2010 WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
), newer AS (
    SELECT report_id FROM arrest_2020 WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
)
SELECT dr_no, COUNT(*) AS crime_rows FROM valid_crimes
WHERE dr_no NOT IN (SELECT report_id FROM older) AND dr_no IN (SELECT report_id FROM newer)
GROUP BY dr_no
