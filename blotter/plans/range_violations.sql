-- Values outside the checkers' inclusive ranges.
SELECT 'crime_2010' AS file, 'crm_cd_1' AS column_name, 100 AS lo, 9999 AS hi, COUNT(*) FILTER (WHERE crm_cd_1 < 100 OR crm_cd_1 > 9999) AS violations FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'crm_cd_2' AS column_name, 100 AS lo, 9999 AS hi, COUNT(*) FILTER (WHERE crm_cd_2 < 100 OR crm_cd_2 > 9999) AS violations FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'crm_cd_3' AS column_name, 100 AS lo, 9999 AS hi, COUNT(*) FILTER (WHERE crm_cd_3 < 100 OR crm_cd_3 > 9999) AS violations FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'crm_cd_4' AS column_name, 100 AS lo, 9999 AS hi, COUNT(*) FILTER (WHERE crm_cd_4 < 100 OR crm_cd_4 > 9999) AS violations FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'vict_age' AS column_name, 0 AS lo, 120 AS hi, COUNT(*) FILTER (WHERE vict_age < 0 OR vict_age > 120) AS violations FROM crime_2010
UNION ALL
SELECT 'crime_2020' AS file, 'crm_cd_1' AS column_name, 100 AS lo, 9999 AS hi, COUNT(*) FILTER (WHERE crm_cd_1 < 100 OR crm_cd_1 > 9999) AS violations FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'crm_cd_2' AS column_name, 100 AS lo, 9999 AS hi, COUNT(*) FILTER (WHERE crm_cd_2 < 100 OR crm_cd_2 > 9999) AS violations FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'crm_cd_3' AS column_name, 100 AS lo, 9999 AS hi, COUNT(*) FILTER (WHERE crm_cd_3 < 100 OR crm_cd_3 > 9999) AS violations FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'crm_cd_4' AS column_name, 100 AS lo, 9999 AS hi, COUNT(*) FILTER (WHERE crm_cd_4 < 100 OR crm_cd_4 > 9999) AS violations FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'vict_age' AS column_name, 0 AS lo, 120 AS hi, COUNT(*) FILTER (WHERE vict_age < 0 OR vict_age > 120) AS violations FROM crime_2020
UNION ALL
SELECT 'arrest_2010', 'age', 0, 120, COUNT(*) FILTER (WHERE age < 0 OR age > 120) FROM arrest_2010
UNION ALL
SELECT 'arrest_2020', 'age', 0, 120, COUNT(*) FILTER (WHERE age < 0 OR age > 120) FROM arrest_2020
