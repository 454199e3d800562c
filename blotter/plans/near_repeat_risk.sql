-- Reports of each crime code, and those followed nearby within two weeks.
WITH crimes AS (
    SELECT DISTINCT crm_cd, dr_no, lat, lon,
        CAST(COALESCE(try_strptime(substr(date_occ, 1, 10), '%Y-%m-%d'), strptime(substr(date_occ, 1, 10), '%m/%d/%Y')) AS DATE) AS day
    FROM (SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020)
    WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F') AND crm_cd IS NOT NULL AND date_occ IS NOT NULL
        AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
), followed AS (
    SELECT DISTINCT a.crm_cd, a.dr_no
    FROM crimes a JOIN crimes b ON a.crm_cd = b.crm_cd AND a.dr_no <> b.dr_no AND b.day - a.day BETWEEN 0 AND 14
    WHERE 2 * 6371000 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) <= 200
)
SELECT crm_cd, COUNT(DISTINCT crimes.dr_no) AS reports, COUNT(DISTINCT f.dr_no) AS followed
FROM crimes LEFT JOIN followed f USING (crm_cd, dr_no) GROUP BY crm_cd
