-- Geocoded valid crimes per area and rounded coordinates.
SELECT area_name AS area, round(lat * 10000) / 10000 AS lat, round(lon * 10000) / 10000 AS lon, COUNT(*) AS crimes
FROM (SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020)
WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F') AND lat IS NOT NULL AND lon IS NOT NULL
GROUP BY 1, 2, 3
