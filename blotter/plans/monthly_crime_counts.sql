-- Valid and cleared crimes per area and month of occurrence.
WITH crimes AS (
    SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020
), arrests AS (
    SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020
), valid_crimes AS (
    SELECT * FROM crimes WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
), valid_arrests AS (
    SELECT * FROM arrests WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
), stamped AS (
    SELECT area_name,
           CAST(date_trunc('month', COALESCE(try_strptime(substr(date_occ, 1, 10), '%Y-%m-%d'), try_strptime(substr(date_occ, 1, 10), '%m/%d/%Y'))
              + to_hours(CAST(time_occ AS INTEGER) // 100) + to_minutes(CAST(time_occ AS INTEGER) % 100)) AS DATE) AS month,
           dr_no IN (SELECT report_id FROM valid_arrests) AS cleared
    FROM valid_crimes
)
SELECT area_name AS area, month, COUNT(*) AS crimes, COUNT(*) FILTER (WHERE cleared) AS cleared
FROM stamped GROUP BY area_name, month
