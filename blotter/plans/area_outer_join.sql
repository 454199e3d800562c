-- Per-area crime and arrest counts, full outer join on the area name.
WITH crimes AS (
    SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020
), arrests AS (
    SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020
), valid_crimes AS (
    SELECT * FROM crimes WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
), valid_arrests AS (
    SELECT * FROM arrests WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
), crime_stats AS (
    SELECT area_name AS neighborhood,
           COUNT(*) AS total_crimes,
           CAST(SUM(CASE WHEN dr_no IN (SELECT report_id FROM valid_arrests) THEN 1 ELSE 0 END) AS BIGINT) AS cleared_crimes,
           COUNT(DISTINCT crm_cd_desc) AS unique_crime_types,
           AVG(CAST(vict_age AS DOUBLE)) AS avg_victim_age
    FROM valid_crimes GROUP BY area_name
), arrest_stats AS (
    SELECT area_name AS neighborhood,
           COUNT(*) AS total_arrests,
           COUNT(DISTINCT charge_group_description) AS unique_charge_types,
           AVG(CAST(age AS DOUBLE)) AS avg_arrestee_age
    FROM valid_arrests GROUP BY area_name
)
SELECT COALESCE(c.neighborhood, a.neighborhood) AS neighborhood,
       c.total_crimes, c.cleared_crimes, a.total_arrests
FROM crime_stats c FULL OUTER JOIN arrest_stats a ON c.neighborhood = a.neighborhood
