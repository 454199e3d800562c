-- Report numbers repeated (or null) among valid crime rows.
WITH valid_crimes AS (
    SELECT dr_no FROM (SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020)
    WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
)
SELECT dr_no, COUNT(*) AS rows FROM valid_crimes GROUP BY dr_no HAVING COUNT(*) > 1 OR dr_no IS NULL
