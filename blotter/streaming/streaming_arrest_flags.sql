-- Final arrest flags of every valid crime row.
SELECT dr_no, COALESCE(dr_no IN (SELECT report_id FROM (SELECT * FROM (SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020) WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F'))), false) AS wasArrested FROM (SELECT * FROM (SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020) WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F'))
