-- Kaplan-Meier shares of valid crimes followed by an arrest, per crime type and number of days.
WITH crimes AS (
    SELECT dr_no, crm_cd, CAST(COALESCE(try_strptime(substr(date_occ, 1, 10), '%Y-%m-%d'), try_strptime(substr(date_occ, 1, 10), '%m/%d/%Y')) AS DATE) AS day
    FROM (SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020)
    WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
), arrests AS (
    SELECT report_id, CAST(COALESCE(try_strptime(substr(arrest_date, 1, 10), '%Y-%m-%d'), try_strptime(substr(arrest_date, 1, 10), '%m/%d/%Y')) AS DATE) AS day
    FROM (SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020)
    WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
), watched AS (
    SELECT crm_cd, (SELECT min(a.day) FROM arrests a WHERE a.report_id = c.dr_no) AS arrested, c.day, e.day AS last_day
    FROM crimes c, (SELECT max(day) AS day FROM arrests) e
    WHERE c.day <= e.day
), waits AS (
    SELECT crm_cd, greatest(COALESCE(arrested, last_day) - day, 0) AS wait, count(*) AS n, count(arrested) AS a
    FROM watched GROUP BY ALL
), chances AS (
    SELECT *, a / sum(n) OVER (PARTITION BY crm_cd ORDER BY wait DESC) AS chance FROM waits
)
SELECT crm_cd, days, CAST(sum(n) AS BIGINT) AS crimes, 1 - COALESCE(product(1 - chance) FILTER (wait <= days), 1) AS arrested_share
FROM chances, (VALUES (1), (7), (30), (90), (365)) h(days)
GROUP BY crm_cd, days
