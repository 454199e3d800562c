-- Per arrest file: valid arrests matching a valid crime, and those in another area.
WITH crimes AS (
    SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020
), arrests AS (
    SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020
), valid_crimes AS (
    SELECT * FROM crimes WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
), valid_arrests AS (
    SELECT * FROM arrests WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
), per_file AS (
    SELECT 'arrest_2010' AS file, report_id, area_name FROM arrest_2010
    WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
    UNION ALL
    SELECT 'arrest_2020', report_id, area_name FROM arrest_2020
    WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
), marked AS (
    SELECT file,
           EXISTS (SELECT 1 FROM valid_crimes c WHERE c.dr_no = p.report_id) AS matched,
           EXISTS (SELECT 1 FROM valid_crimes c WHERE c.dr_no = p.report_id AND c.area_name = p.area_name) AS same_area
    FROM per_file p
), files AS (SELECT 'arrest_2010' AS file UNION ALL SELECT 'arrest_2020')
SELECT f.file, COUNT(m.file) AS valid_arrests,
       COUNT(*) FILTER (WHERE m.matched) AS matched_arrests,
       COUNT(*) FILTER (WHERE m.matched AND NOT m.same_area) AS other_area,
       CAST(COUNT(*) FILTER (WHERE m.matched) AS DOUBLE) / NULLIF(COUNT(m.file), 0) AS match_share
FROM files f LEFT JOIN marked m ON m.file = f.file
GROUP BY f.file
