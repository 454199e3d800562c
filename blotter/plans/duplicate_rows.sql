-- Exact repeated rows and repeated keys per extract.
SELECT 'crime_2010' AS file, (SELECT COUNT(*) FROM crime_2010) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM crime_2010)) AS distinct_rows,
       (SELECT COUNT(*) FROM crime_2010) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM crime_2010)) AS repeated_rows,
       (SELECT COUNT(*) FROM (SELECT dr_no FROM crime_2010 GROUP BY dr_no HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'crime_2020' AS file, (SELECT COUNT(*) FROM crime_2020) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM crime_2020)) AS distinct_rows,
       (SELECT COUNT(*) FROM crime_2020) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM crime_2020)) AS repeated_rows,
       (SELECT COUNT(*) FROM (SELECT dr_no FROM crime_2020 GROUP BY dr_no HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'arrest_2010' AS file, (SELECT COUNT(*) FROM arrest_2010) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM arrest_2010)) AS distinct_rows,
       (SELECT COUNT(*) FROM arrest_2010) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM arrest_2010)) AS repeated_rows,
       (SELECT COUNT(*) FROM (SELECT report_id FROM arrest_2010 GROUP BY report_id HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'arrest_2020' AS file, (SELECT COUNT(*) FROM arrest_2020) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM arrest_2020)) AS distinct_rows,
       (SELECT COUNT(*) FROM arrest_2020) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM arrest_2020)) AS repeated_rows,
       (SELECT COUNT(*) FROM (SELECT report_id FROM arrest_2020 GROUP BY report_id HAVING COUNT(*) > 1)) AS repeated_keys
