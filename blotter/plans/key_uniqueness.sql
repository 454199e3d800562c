-- Non-null, distinct and null key counts per extract.
SELECT 'crime_2010' AS file, COUNT(dr_no) AS non_null_keys, COUNT(DISTINCT dr_no) AS distinct_keys,
       COUNT(dr_no) - COUNT(DISTINCT dr_no) AS surplus, COUNT(*) - COUNT(dr_no) AS null_keys,
       COUNT(dr_no) = COUNT(DISTINCT dr_no) AS passed FROM crime_2010
UNION ALL
SELECT 'crime_2020', COUNT(dr_no), COUNT(DISTINCT dr_no), COUNT(dr_no) - COUNT(DISTINCT dr_no),
       COUNT(*) - COUNT(dr_no), COUNT(dr_no) = COUNT(DISTINCT dr_no) FROM crime_2020
UNION ALL
SELECT 'arrest_2010', COUNT(report_id), COUNT(DISTINCT report_id), COUNT(report_id) - COUNT(DISTINCT report_id),
       COUNT(*) - COUNT(report_id), COUNT(report_id) = COUNT(DISTINCT report_id) FROM arrest_2010
UNION ALL
SELECT 'arrest_2020', COUNT(report_id), COUNT(DISTINCT report_id), COUNT(report_id) - COUNT(DISTINCT report_id),
       COUNT(*) - COUNT(report_id), COUNT(report_id) = COUNT(DISTINCT report_id) FROM arrest_2020
