-- The fewest places that hold half of an area's crimes of a year.
WITH places AS (
    SELECT area_name AS area,
        CAST(year(COALESCE(try_strptime(substr(date_occ, 1, 10), '%Y-%m-%d'), try_strptime(substr(date_occ, 1, 10), '%m/%d/%Y'))) AS INTEGER) AS year,
        round(lat * 10000) AS lat, round(lon * 10000) AS lon, count(*) AS n
    FROM (SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020)
    WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F') AND date_occ IS NOT NULL
        AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER busiest AS place, sum(n) OVER busiest AS held, sum(n) OVER (PARTITION BY area, year) AS crimes
    FROM places
    WINDOW busiest AS (PARTITION BY area, year ORDER BY n DESC, lat, lon ROWS UNBOUNDED PRECEDING)
)
SELECT area, year, CAST(max(crimes) AS BIGINT) AS crimes, count(*) AS places,
       min(place) FILTER (2 * held >= crimes) AS places_with_half, places_with_half / count(*) AS share
FROM ranked GROUP BY area, year
