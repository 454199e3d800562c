-- Age placeholder 0 and null ages per extract.
SELECT 'crime_2010' AS file, COUNT(*) FILTER (WHERE vict_age = 0) AS zero_ages,
       COUNT(*) FILTER (WHERE vict_age IS NULL) AS null_ages, COUNT(*) AS rows FROM crime_2010
UNION ALL
SELECT 'crime_2020', COUNT(*) FILTER (WHERE vict_age = 0), COUNT(*) FILTER (WHERE vict_age IS NULL), COUNT(*) FROM crime_2020
UNION ALL
SELECT 'arrest_2010', COUNT(*) FILTER (WHERE age = 0), COUNT(*) FILTER (WHERE age IS NULL), COUNT(*) FROM arrest_2010
UNION ALL
SELECT 'arrest_2020', COUNT(*) FILTER (WHERE age = 0), COUNT(*) FILTER (WHERE age IS NULL), COUNT(*) FROM arrest_2020
