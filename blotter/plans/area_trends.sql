-- Crimes, cleared crimes and arrests per area and month, with the clearance rate.
WITH valid_crimes AS (
    SELECT * FROM (SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020)
    WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
), valid_arrests AS (
    SELECT * FROM (SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020)
    WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
), c AS (
    SELECT area_name AS area,
           CAST(date_trunc('month',
               COALESCE(try_strptime(substr(date_occ, 1, 10), '%Y-%m-%d'), try_strptime(substr(date_occ, 1, 10), '%m/%d/%Y'))
               + to_hours(CAST(time_occ AS INTEGER) // 100) + to_minutes(CAST(time_occ AS INTEGER) % 100)) AS DATE) AS month,
           COUNT(*) AS crimes,
           COUNT(*) FILTER (WHERE dr_no IN (SELECT report_id FROM valid_arrests)) AS cleared
    FROM valid_crimes GROUP BY 1, 2
), a AS (
    SELECT area_name AS area,
           CAST(date_trunc('month',
               COALESCE(try_strptime(substr(arrest_date, 1, 10), '%Y-%m-%d'), try_strptime(substr(arrest_date, 1, 10), '%m/%d/%Y'))
               + to_hours(CAST(arrest_time AS INTEGER) // 100) + to_minutes(CAST(arrest_time AS INTEGER) % 100)) AS DATE) AS month,
           COUNT(*) AS arrests
    FROM valid_arrests GROUP BY 1, 2
)
SELECT COALESCE(c.area, a.area) AS area, COALESCE(c.month, a.month) AS month, c.crimes, c.cleared, a.arrests,
       round(CAST(c.cleared AS DOUBLE) * 100 / c.crimes * 100) / 100 AS clearance_rate
FROM c FULL OUTER JOIN a ON c.area = a.area AND c.month = a.month
