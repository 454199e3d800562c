-- Points of every geocoded valid arrest.
WITH crimes AS (
    SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020
), arrests AS (
    SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020
), valid_crimes AS (
    SELECT * FROM crimes WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
), valid_arrests AS (
    SELECT * FROM arrests WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
)
SELECT lat, lon, charge_group_description, CAST(COALESCE(try_strptime(substr(arrest_date, 1, 10), '%Y-%m-%d'), try_strptime(substr(arrest_date, 1, 10), '%m/%d/%Y'))
              + to_hours(CAST(arrest_time AS INTEGER) // 100) + to_minutes(CAST(arrest_time AS INTEGER) % 100) AS TIMESTAMP) AS ArrestDateTime
FROM valid_arrests WHERE lat IS NOT NULL AND lon IS NOT NULL
