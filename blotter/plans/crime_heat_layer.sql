-- Points of every geocoded valid crime.
WITH crimes AS (
    SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020
), arrests AS (
    SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020
), valid_crimes AS (
    SELECT * FROM crimes WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
), valid_arrests AS (
    SELECT * FROM arrests WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
)
SELECT CAST(lat AS FLOAT) AS lat, CAST(lon AS FLOAT) AS lon, crm_cd_desc, CAST(COALESCE(try_strptime(substr(date_occ, 1, 10), '%Y-%m-%d'), try_strptime(substr(date_occ, 1, 10), '%m/%d/%Y'))
              + to_hours(CAST(time_occ AS INTEGER) // 100) + to_minutes(CAST(time_occ AS INTEGER) % 100) AS TIMESTAMP) AS DATETIMEOCC
FROM valid_crimes WHERE lat IS NOT NULL AND lon IS NOT NULL
