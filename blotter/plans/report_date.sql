-- Report date of every crime row.
SELECT dr_no, CAST(COALESCE(try_strptime(substr(date_rptd, 1, 10), '%Y-%m-%d'), try_strptime(substr(date_rptd, 1, 10), '%m/%d/%Y')) AS DATE) AS date_rptd
FROM (SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020)
