-- Valid crimes per area, victim sex and age band.
SELECT area_name AS area, vict_sex,
    CAST(CASE WHEN vict_age = 0 THEN 0 WHEN vict_age < 10 THEN 1 ELSE vict_age // 10 * 10 END AS INTEGER) AS age_from,
    COUNT(*) AS crimes
FROM (SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020)
WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
GROUP BY ALL
