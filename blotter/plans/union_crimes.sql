-- Both crime extracts by position, every row kept.
SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020
