-- Every valid crime and valid arrest sharing a report number.
WITH crimes AS (
    SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020
), arrests AS (
    SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020
), valid_crimes AS (
    SELECT * FROM crimes WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
), valid_arrests AS (
    SELECT * FROM arrests WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
), c AS (
    SELECT dr_no, area_name, CAST(COALESCE(try_strptime(substr(date_occ, 1, 10), '%Y-%m-%d'), try_strptime(substr(date_occ, 1, 10), '%m/%d/%Y'))
              + to_hours(CAST(time_occ AS INTEGER) // 100) + to_minutes(CAST(time_occ AS INTEGER) % 100) AS TIMESTAMP) AS DATETIMEOCC FROM valid_crimes
), a AS (
    SELECT report_id, area_name, CAST(COALESCE(try_strptime(substr(arrest_date, 1, 10), '%Y-%m-%d'), try_strptime(substr(arrest_date, 1, 10), '%m/%d/%Y'))
              + to_hours(CAST(arrest_time AS INTEGER) // 100) + to_minutes(CAST(arrest_time AS INTEGER) % 100) AS TIMESTAMP) AS ArrestDateTime FROM valid_arrests
)
SELECT c.dr_no, c.DATETIMEOCC, a.ArrestDateTime,
       (epoch(a.ArrestDateTime) - epoch(c.DATETIMEOCC)) / 3600.0 AS lag_hours,
       c.area_name = a.area_name AS same_area
FROM c JOIN a ON c.dr_no = a.report_id
