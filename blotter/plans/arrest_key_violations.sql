-- Report IDs repeated (or null) among valid arrest rows.
WITH valid_arrests AS (
    SELECT report_id FROM (SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020)
    WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
)
SELECT report_id, COUNT(*) AS rows FROM valid_arrests GROUP BY report_id HAVING COUNT(*) > 1 OR report_id IS NULL
