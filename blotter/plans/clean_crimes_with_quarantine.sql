-- Valid crimes whose report number is on no other valid row, in the published layout.
WITH kept AS (
    SELECT * FROM (SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020)
    WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
), repeated AS (
    SELECT dr_no FROM kept GROUP BY dr_no HAVING COUNT(*) > 1
)
SELECT dr_no, CAST(COALESCE(try_strptime(substr(date_rptd, 1, 10), '%Y-%m-%d'), try_strptime(substr(date_rptd, 1, 10), '%m/%d/%Y')) AS DATE) AS date_rptd, CAST(area AS SMALLINT) AS area, area_name,
       CAST(rpt_dist_no AS SMALLINT) AS rpt_dist_no, CAST(part_1_2 AS SMALLINT) AS part_1_2,
       CAST(crm_cd AS SMALLINT) AS crm_cd, crm_cd_desc, mocodes, CAST(vict_age AS SMALLINT) AS vict_age,
       vict_sex, vict_descent, CAST(premis_cd AS SMALLINT) AS premis_cd, premis_desc, weapon_used_cd,
       weapon_desc, status, status_desc, CAST(crm_cd_1 AS SMALLINT) AS crm_cd_1, CAST(crm_cd_2 AS SMALLINT) AS crm_cd_2,
       CAST(crm_cd_3 AS SMALLINT) AS crm_cd_3, CAST(crm_cd_4 AS SMALLINT) AS crm_cd_4, location, cross_street,
       CAST(lat AS FLOAT) AS lat, CAST(lon AS FLOAT) AS lon, CAST(COALESCE(try_strptime(substr(date_occ, 1, 10), '%Y-%m-%d'), try_strptime(substr(date_occ, 1, 10), '%m/%d/%Y')) + to_hours(CAST(time_occ AS INTEGER) // 100) + to_minutes(CAST(time_occ AS INTEGER) % 100) AS TIMESTAMP) AS DATETIMEOCC
FROM kept WHERE dr_no NOT IN (SELECT dr_no FROM repeated)
