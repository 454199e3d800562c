-- Classes of the raw HHMM clock texts.
SELECT 'crime_2010' AS file, 'time_occ' AS column_name, class, COUNT(*) AS rows
FROM (SELECT CASE WHEN time_occ IS NULL THEN 'null' WHEN time_occ = '2400' THEN 'midnight_2400' WHEN regexp_full_match(time_occ, '[0-9]{4}') AND CAST(time_occ AS INTEGER) // 100 <= 23 AND CAST(time_occ AS INTEGER) % 100 <= 59 THEN 'padded' WHEN regexp_full_match(time_occ, '[0-9]{1,3}') AND CAST(time_occ AS INTEGER) // 100 <= 23 AND CAST(time_occ AS INTEGER) % 100 <= 59 THEN 'unpadded' ELSE 'invalid' END AS class FROM crime_2010) GROUP BY class
UNION ALL
SELECT 'crime_2020' AS file, 'time_occ' AS column_name, class, COUNT(*) AS rows
FROM (SELECT CASE WHEN time_occ IS NULL THEN 'null' WHEN time_occ = '2400' THEN 'midnight_2400' WHEN regexp_full_match(time_occ, '[0-9]{4}') AND CAST(time_occ AS INTEGER) // 100 <= 23 AND CAST(time_occ AS INTEGER) % 100 <= 59 THEN 'padded' WHEN regexp_full_match(time_occ, '[0-9]{1,3}') AND CAST(time_occ AS INTEGER) // 100 <= 23 AND CAST(time_occ AS INTEGER) % 100 <= 59 THEN 'unpadded' ELSE 'invalid' END AS class FROM crime_2020) GROUP BY class
UNION ALL
SELECT 'arrest_2010' AS file, 'arrest_time' AS column_name, class, COUNT(*) AS rows
FROM (SELECT CASE WHEN arrest_time IS NULL THEN 'null' WHEN arrest_time = '2400' THEN 'midnight_2400' WHEN regexp_full_match(arrest_time, '[0-9]{4}') AND CAST(arrest_time AS INTEGER) // 100 <= 23 AND CAST(arrest_time AS INTEGER) % 100 <= 59 THEN 'padded' WHEN regexp_full_match(arrest_time, '[0-9]{1,3}') AND CAST(arrest_time AS INTEGER) // 100 <= 23 AND CAST(arrest_time AS INTEGER) % 100 <= 59 THEN 'unpadded' ELSE 'invalid' END AS class FROM arrest_2010) GROUP BY class
UNION ALL
SELECT 'arrest_2010' AS file, 'booking_time' AS column_name, class, COUNT(*) AS rows
FROM (SELECT CASE WHEN booking_time IS NULL THEN 'null' WHEN booking_time = '2400' THEN 'midnight_2400' WHEN regexp_full_match(booking_time, '[0-9]{4}') AND CAST(booking_time AS INTEGER) // 100 <= 23 AND CAST(booking_time AS INTEGER) % 100 <= 59 THEN 'padded' WHEN regexp_full_match(booking_time, '[0-9]{1,3}') AND CAST(booking_time AS INTEGER) // 100 <= 23 AND CAST(booking_time AS INTEGER) % 100 <= 59 THEN 'unpadded' ELSE 'invalid' END AS class FROM arrest_2010) GROUP BY class
UNION ALL
SELECT 'arrest_2020' AS file, 'arrest_time' AS column_name, class, COUNT(*) AS rows
FROM (SELECT CASE WHEN arrest_time IS NULL THEN 'null' WHEN arrest_time = '2400' THEN 'midnight_2400' WHEN regexp_full_match(arrest_time, '[0-9]{4}') AND CAST(arrest_time AS INTEGER) // 100 <= 23 AND CAST(arrest_time AS INTEGER) % 100 <= 59 THEN 'padded' WHEN regexp_full_match(arrest_time, '[0-9]{1,3}') AND CAST(arrest_time AS INTEGER) // 100 <= 23 AND CAST(arrest_time AS INTEGER) % 100 <= 59 THEN 'unpadded' ELSE 'invalid' END AS class FROM arrest_2020) GROUP BY class
UNION ALL
SELECT 'arrest_2020' AS file, 'booking_time' AS column_name, class, COUNT(*) AS rows
FROM (SELECT CASE WHEN booking_time IS NULL THEN 'null' WHEN booking_time = '2400' THEN 'midnight_2400' WHEN regexp_full_match(booking_time, '[0-9]{4}') AND CAST(booking_time AS INTEGER) // 100 <= 23 AND CAST(booking_time AS INTEGER) % 100 <= 59 THEN 'padded' WHEN regexp_full_match(booking_time, '[0-9]{1,3}') AND CAST(booking_time AS INTEGER) // 100 <= 23 AND CAST(booking_time AS INTEGER) % 100 <= 59 THEN 'unpadded' ELSE 'invalid' END AS class FROM arrest_2020) GROUP BY class
