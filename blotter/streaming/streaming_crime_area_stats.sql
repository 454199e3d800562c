-- Final per-area figures of the crime stream.
SELECT area_name AS neighborhood, COUNT(*) AS total_crimes, COUNT(DISTINCT crm_cd_desc) AS unique_crime_types,
       AVG(CAST(vict_age AS DOUBLE)) AS avg_victim_age
FROM (SELECT * FROM (SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020) WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')) GROUP BY area_name
