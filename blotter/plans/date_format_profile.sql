-- Text layouts of each raw date column.
SELECT 'crime_2010' AS file, 'date_rptd' AS column_name, layout, COUNT(*) AS rows, MIN(day) AS min_date, MAX(day) AS max_date
FROM (SELECT CASE WHEN date_rptd IS NULL THEN 'null' WHEN try_strptime(substr(date_rptd, 1, 10), '%Y-%m-%d') IS NOT NULL THEN 'iso' WHEN try_strptime(substr(date_rptd, 1, 10), '%m/%d/%Y') IS NOT NULL THEN 'us' ELSE 'other' END AS layout, CAST(COALESCE(try_strptime(substr(date_rptd, 1, 10), '%Y-%m-%d'), try_strptime(substr(date_rptd, 1, 10), '%m/%d/%Y')) AS DATE) AS day FROM crime_2010) GROUP BY layout
UNION ALL
SELECT 'crime_2010' AS file, 'date_occ' AS column_name, layout, COUNT(*) AS rows, MIN(day) AS min_date, MAX(day) AS max_date
FROM (SELECT CASE WHEN date_occ IS NULL THEN 'null' WHEN try_strptime(substr(date_occ, 1, 10), '%Y-%m-%d') IS NOT NULL THEN 'iso' WHEN try_strptime(substr(date_occ, 1, 10), '%m/%d/%Y') IS NOT NULL THEN 'us' ELSE 'other' END AS layout, CAST(COALESCE(try_strptime(substr(date_occ, 1, 10), '%Y-%m-%d'), try_strptime(substr(date_occ, 1, 10), '%m/%d/%Y')) AS DATE) AS day FROM crime_2010) GROUP BY layout
UNION ALL
SELECT 'crime_2020' AS file, 'date_rptd' AS column_name, layout, COUNT(*) AS rows, MIN(day) AS min_date, MAX(day) AS max_date
FROM (SELECT CASE WHEN date_rptd IS NULL THEN 'null' WHEN try_strptime(substr(date_rptd, 1, 10), '%Y-%m-%d') IS NOT NULL THEN 'iso' WHEN try_strptime(substr(date_rptd, 1, 10), '%m/%d/%Y') IS NOT NULL THEN 'us' ELSE 'other' END AS layout, CAST(COALESCE(try_strptime(substr(date_rptd, 1, 10), '%Y-%m-%d'), try_strptime(substr(date_rptd, 1, 10), '%m/%d/%Y')) AS DATE) AS day FROM crime_2020) GROUP BY layout
UNION ALL
SELECT 'crime_2020' AS file, 'date_occ' AS column_name, layout, COUNT(*) AS rows, MIN(day) AS min_date, MAX(day) AS max_date
FROM (SELECT CASE WHEN date_occ IS NULL THEN 'null' WHEN try_strptime(substr(date_occ, 1, 10), '%Y-%m-%d') IS NOT NULL THEN 'iso' WHEN try_strptime(substr(date_occ, 1, 10), '%m/%d/%Y') IS NOT NULL THEN 'us' ELSE 'other' END AS layout, CAST(COALESCE(try_strptime(substr(date_occ, 1, 10), '%Y-%m-%d'), try_strptime(substr(date_occ, 1, 10), '%m/%d/%Y')) AS DATE) AS day FROM crime_2020) GROUP BY layout
UNION ALL
SELECT 'arrest_2010' AS file, 'arrest_date' AS column_name, layout, COUNT(*) AS rows, MIN(day) AS min_date, MAX(day) AS max_date
FROM (SELECT CASE WHEN arrest_date IS NULL THEN 'null' WHEN try_strptime(substr(arrest_date, 1, 10), '%Y-%m-%d') IS NOT NULL THEN 'iso' WHEN try_strptime(substr(arrest_date, 1, 10), '%m/%d/%Y') IS NOT NULL THEN 'us' ELSE 'other' END AS layout, CAST(COALESCE(try_strptime(substr(arrest_date, 1, 10), '%Y-%m-%d'), try_strptime(substr(arrest_date, 1, 10), '%m/%d/%Y')) AS DATE) AS day FROM arrest_2010) GROUP BY layout
UNION ALL
SELECT 'arrest_2010' AS file, 'booking_date' AS column_name, layout, COUNT(*) AS rows, MIN(day) AS min_date, MAX(day) AS max_date
FROM (SELECT CASE WHEN booking_date IS NULL THEN 'null' WHEN try_strptime(substr(booking_date, 1, 10), '%Y-%m-%d') IS NOT NULL THEN 'iso' WHEN try_strptime(substr(booking_date, 1, 10), '%m/%d/%Y') IS NOT NULL THEN 'us' ELSE 'other' END AS layout, CAST(COALESCE(try_strptime(substr(booking_date, 1, 10), '%Y-%m-%d'), try_strptime(substr(booking_date, 1, 10), '%m/%d/%Y')) AS DATE) AS day FROM arrest_2010) GROUP BY layout
UNION ALL
SELECT 'arrest_2020' AS file, 'arrest_date' AS column_name, layout, COUNT(*) AS rows, MIN(day) AS min_date, MAX(day) AS max_date
FROM (SELECT CASE WHEN arrest_date IS NULL THEN 'null' WHEN try_strptime(substr(arrest_date, 1, 10), '%Y-%m-%d') IS NOT NULL THEN 'iso' WHEN try_strptime(substr(arrest_date, 1, 10), '%m/%d/%Y') IS NOT NULL THEN 'us' ELSE 'other' END AS layout, CAST(COALESCE(try_strptime(substr(arrest_date, 1, 10), '%Y-%m-%d'), try_strptime(substr(arrest_date, 1, 10), '%m/%d/%Y')) AS DATE) AS day FROM arrest_2020) GROUP BY layout
UNION ALL
SELECT 'arrest_2020' AS file, 'booking_date' AS column_name, layout, COUNT(*) AS rows, MIN(day) AS min_date, MAX(day) AS max_date
FROM (SELECT CASE WHEN booking_date IS NULL THEN 'null' WHEN try_strptime(substr(booking_date, 1, 10), '%Y-%m-%d') IS NOT NULL THEN 'iso' WHEN try_strptime(substr(booking_date, 1, 10), '%m/%d/%Y') IS NOT NULL THEN 'us' ELSE 'other' END AS layout, CAST(COALESCE(try_strptime(substr(booking_date, 1, 10), '%Y-%m-%d'), try_strptime(substr(booking_date, 1, 10), '%m/%d/%Y')) AS DATE) AS day FROM arrest_2020) GROUP BY layout
