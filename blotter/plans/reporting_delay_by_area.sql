-- Days from occurrence to report per area.
WITH crimes AS (
    SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020
), dated AS (
    SELECT area_name,
           date_diff('day',
               CAST(COALESCE(try_strptime(substr(date_occ, 1, 10), '%Y-%m-%d'), try_strptime(substr(date_occ, 1, 10), '%m/%d/%Y')) AS DATE),
               CAST(COALESCE(try_strptime(substr(date_rptd, 1, 10), '%Y-%m-%d'), try_strptime(substr(date_rptd, 1, 10), '%m/%d/%Y')) AS DATE)) AS delay
    FROM crimes WHERE date_occ IS NOT NULL AND date_rptd IS NOT NULL
)
SELECT area_name AS area, COUNT(*) AS reports, AVG(CAST(delay AS DOUBLE)) AS avg_delay_days,
       CAST(MAX(delay) AS INTEGER) AS max_delay_days, COUNT(*) FILTER (WHERE delay < 0) AS early_reports
FROM dated GROUP BY area_name
