-- Occurrence timestamp of every crime row.
SELECT dr_no, CAST(COALESCE(try_strptime(substr(date_occ, 1, 10), '%Y-%m-%d'), try_strptime(substr(date_occ, 1, 10), '%m/%d/%Y')) + to_hours(CAST(time_occ AS INTEGER) // 100) + to_minutes(CAST(time_occ AS INTEGER) % 100) AS TIMESTAMP) AS DATETIMEOCC
FROM (SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020)
