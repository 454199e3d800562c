-- Geocoded valid arrests per area and rounded coordinates.
SELECT area_name AS area, round(lat * 10000) / 10000 AS lat, round(lon * 10000) / 10000 AS lon, COUNT(*) AS arrests
FROM (SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020)
WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F') AND lat IS NOT NULL AND lon IS NOT NULL
GROUP BY 1, 2, 3
