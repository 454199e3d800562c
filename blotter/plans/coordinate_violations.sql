-- Coordinates missing or outside the city's bounding box.
SELECT 'crime_2010' AS file, 'lat' AS axis, COUNT(*) FILTER (WHERE lat IS NULL OR lat < 30 OR lat > 40) AS violations, COUNT(*) FILTER (WHERE lat IS NULL) AS nulls FROM crime_2010
UNION ALL
SELECT 'crime_2010', 'lon', COUNT(*) FILTER (WHERE lon IS NULL OR lon < -120 OR lon > -110), COUNT(*) FILTER (WHERE lon IS NULL) FROM crime_2010
UNION ALL
SELECT 'crime_2020' AS file, 'lat' AS axis, COUNT(*) FILTER (WHERE lat IS NULL OR lat < 30 OR lat > 40) AS violations, COUNT(*) FILTER (WHERE lat IS NULL) AS nulls FROM crime_2020
UNION ALL
SELECT 'crime_2020', 'lon', COUNT(*) FILTER (WHERE lon IS NULL OR lon < -120 OR lon > -110), COUNT(*) FILTER (WHERE lon IS NULL) FROM crime_2020
UNION ALL
SELECT 'arrest_2010' AS file, 'lat' AS axis, COUNT(*) FILTER (WHERE lat IS NULL OR lat < 30 OR lat > 40) AS violations, COUNT(*) FILTER (WHERE lat IS NULL) AS nulls FROM arrest_2010
UNION ALL
SELECT 'arrest_2010', 'lon', COUNT(*) FILTER (WHERE lon IS NULL OR lon < -120 OR lon > -110), COUNT(*) FILTER (WHERE lon IS NULL) FROM arrest_2010
UNION ALL
SELECT 'arrest_2020' AS file, 'lat' AS axis, COUNT(*) FILTER (WHERE lat IS NULL OR lat < 30 OR lat > 40) AS violations, COUNT(*) FILTER (WHERE lat IS NULL) AS nulls FROM arrest_2020
UNION ALL
SELECT 'arrest_2020', 'lon', COUNT(*) FILTER (WHERE lon IS NULL OR lon < -120 OR lon > -110), COUNT(*) FILTER (WHERE lon IS NULL) FROM arrest_2020
