-- Valid crimes and arrests per grid cell and month.
WITH valid_crimes AS (
    SELECT * FROM (SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020)
    WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F') AND lat IS NOT NULL AND lon IS NOT NULL
), valid_arrests AS (
    SELECT * FROM (SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020)
    WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F') AND lat IS NOT NULL AND lon IS NOT NULL
), c AS (
    SELECT area_name AS area, round(lat * 10000) / 10000 AS lat, round(lon * 10000) / 10000 AS lon,
           CAST(date_trunc('month',
               COALESCE(try_strptime(substr(date_occ, 1, 10), '%Y-%m-%d'), try_strptime(substr(date_occ, 1, 10), '%m/%d/%Y'))
               + to_hours(CAST(time_occ AS INTEGER) // 100) + to_minutes(CAST(time_occ AS INTEGER) % 100)) AS DATE) AS month,
           COUNT(*) AS crimes
    FROM valid_crimes GROUP BY 1, 2, 3, 4
), a AS (
    SELECT area_name AS area, round(lat * 10000) / 10000 AS lat, round(lon * 10000) / 10000 AS lon,
           CAST(date_trunc('month',
               COALESCE(try_strptime(substr(arrest_date, 1, 10), '%Y-%m-%d'), try_strptime(substr(arrest_date, 1, 10), '%m/%d/%Y'))
               + to_hours(CAST(arrest_time AS INTEGER) // 100) + to_minutes(CAST(arrest_time AS INTEGER) % 100)) AS DATE) AS month,
           COUNT(*) AS arrests
    FROM valid_arrests GROUP BY 1, 2, 3, 4
)
SELECT COALESCE(c.area, a.area) AS area, COALESCE(c.lat, a.lat) AS lat, COALESCE(c.lon, a.lon) AS lon,
       COALESCE(c.month, a.month) AS month, c.crimes, a.arrests
FROM c FULL OUTER JOIN a ON c.area = a.area AND c.lat = a.lat AND c.lon = a.lon AND c.month = a.month
