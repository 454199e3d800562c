-- Rows per kind, file and outcome of the quarantine split.
WITH crimes AS (
    SELECT 'crime_2010' AS file, * FROM crime_2010 UNION ALL SELECT 'crime_2020', * FROM crime_2020
), crime_kept AS (
    SELECT * FROM crimes WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
), crime_repeated AS (
    SELECT dr_no FROM crime_kept GROUP BY dr_no HAVING COUNT(*) > 1 OR dr_no IS NULL
), arrests AS (
    SELECT 'arrest_2010' AS file, * FROM arrest_2010 UNION ALL SELECT 'arrest_2020', * FROM arrest_2020
), arrest_kept AS (
    SELECT * FROM arrests WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
), arrest_repeated AS (
    SELECT report_id FROM arrest_kept GROUP BY report_id HAVING COUNT(*) > 1 OR report_id IS NULL
), routed AS (
    SELECT 'crime' AS kind, file,
           CASE WHEN NOT COALESCE(vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F'), false) THEN 'invalid'
                WHEN dr_no IN (SELECT dr_no FROM crime_repeated) THEN 'repeated_key'
                ELSE 'published' END AS outcome
    FROM crimes
    UNION ALL
    SELECT 'arrest', file,
           CASE WHEN NOT COALESCE(age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F'), false) THEN 'invalid'
                WHEN report_id IN (SELECT report_id FROM arrest_repeated) THEN 'repeated_key'
                ELSE 'published' END
    FROM arrests
)
SELECT kind, file, outcome, COUNT(*) AS rows FROM routed GROUP BY kind, file, outcome
