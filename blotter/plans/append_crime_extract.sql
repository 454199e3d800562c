-- The crime staging table: the older extract with the current one appended.
SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020
