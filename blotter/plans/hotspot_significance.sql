-- Gi* score of each cell of a hundredth of a degree, over cells with crimes.
WITH cells AS (
    SELECT CAST(round(lat * 100) AS BIGINT) AS i, CAST(round(lon * 100) AS BIGINT) AS j, COUNT(*) AS x
    FROM (SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020)
    WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F') AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
    GROUP BY ALL
), totals AS (
    SELECT COUNT(*) AS n, avg(x) AS m, stddev_pop(x) AS d FROM cells
), around AS (
    SELECT a.i, a.j, a.x, COUNT(*) AS w, SUM(b.x) AS s
    FROM cells a JOIN cells b ON b.i BETWEEN a.i - 1 AND a.i + 1 AND b.j BETWEEN a.j - 1 AND a.j + 1
    GROUP BY ALL
)
SELECT i / 100 AS lat, j / 100 AS lon, x AS crimes,
    CASE WHEN w < n AND d > 0 THEN round((s - m * w) / (d * sqrt((n * w - w * w) / (n - 1))), 4) END AS z_score
FROM around, totals
