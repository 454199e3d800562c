-- Report numbers present in both crime extracts.
WITH both_files AS (
    SELECT dr_no FROM crime_2010 INTERSECT SELECT dr_no FROM crime_2020
), counts AS (
    SELECT dr_no,
           (SELECT COUNT(*) FROM crime_2010 o WHERE o.dr_no = b.dr_no) AS rows_2010,
           (SELECT COUNT(*) FROM crime_2020 n WHERE n.dr_no = b.dr_no) AS rows_2020
    FROM both_files b
), versions AS (
    SELECT dr_no, COUNT(*) AS versions FROM (
        SELECT DISTINCT * FROM (SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020)
        WHERE dr_no IN (SELECT dr_no FROM both_files)
    ) GROUP BY dr_no
)
SELECT c.dr_no, c.rows_2010, c.rows_2020, v.versions = 1 AS identical
FROM counts c JOIN versions v ON c.dr_no = v.dr_no
