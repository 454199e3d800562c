-- Valid arrests and those matching a valid crime, per area and month of arrest.
WITH valid_crimes AS (
    SELECT dr_no FROM (SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020)
    WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
), valid_arrests AS (
    SELECT * FROM (SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020)
    WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
), stamped AS (
    SELECT area_name,
           CAST(date_trunc('month',
               COALESCE(try_strptime(substr(arrest_date, 1, 10), '%Y-%m-%d'), try_strptime(substr(arrest_date, 1, 10), '%m/%d/%Y'))
               + to_hours(CAST(arrest_time AS INTEGER) // 100) + to_minutes(CAST(arrest_time AS INTEGER) % 100)) AS DATE) AS month,
           report_id IN (SELECT dr_no FROM valid_crimes) AS matched
    FROM valid_arrests
)
SELECT area_name AS area, month, COUNT(*) AS arrests, COUNT(*) FILTER (WHERE matched) AS matched
FROM stamped GROUP BY area_name, month
