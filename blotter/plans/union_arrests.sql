-- Both arrest extracts by position, every row kept.
SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020
