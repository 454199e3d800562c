-- Crime rows whose part 1/2 class is neither 1 nor 2.
SELECT 'crime_2010' AS file, COUNT(*) FILTER (WHERE part_1_2 NOT IN (1, 2)) AS violations,
       COUNT(*) FILTER (WHERE part_1_2 IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE part_1_2 NOT IN (1, 2)) = 0 AS passed FROM crime_2010
UNION ALL
SELECT 'crime_2020', COUNT(*) FILTER (WHERE part_1_2 NOT IN (1, 2)), COUNT(*) FILTER (WHERE part_1_2 IS NULL),
       COUNT(*) FILTER (WHERE part_1_2 NOT IN (1, 2)) = 0 FROM crime_2020
