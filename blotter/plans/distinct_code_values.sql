-- Each stored code value, null included, with its row count.
SELECT 'crime_2010' AS file, 'vict_sex' AS column_name, vict_sex AS value, COUNT(*) AS rows FROM crime_2010 GROUP BY vict_sex
UNION ALL SELECT 'crime_2020', 'vict_sex', vict_sex, COUNT(*) FROM crime_2020 GROUP BY vict_sex
UNION ALL SELECT 'arrest_2010', 'sex_code', sex_code, COUNT(*) FROM arrest_2010 GROUP BY sex_code
UNION ALL SELECT 'arrest_2010', 'arrest_type_code', arrest_type_code, COUNT(*) FROM arrest_2010 GROUP BY arrest_type_code
UNION ALL SELECT 'arrest_2020', 'sex_code', sex_code, COUNT(*) FROM arrest_2020 GROUP BY sex_code
UNION ALL SELECT 'arrest_2020', 'arrest_type_code', arrest_type_code, COUNT(*) FROM arrest_2020 GROUP BY arrest_type_code
