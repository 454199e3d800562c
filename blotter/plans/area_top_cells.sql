-- The five highest-ratio cells within each area.
WITH crimes AS (
    SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020
), arrests AS (
    SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020
), valid_crimes AS (
    SELECT * FROM crimes WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F')
), valid_arrests AS (
    SELECT * FROM arrests WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
), crime_cells AS (
    SELECT area_name AS area, round(lat * 10000) / 10000 AS lat, round(lon * 10000) / 10000 AS lon, COUNT(*) AS crimes
    FROM valid_crimes WHERE lat IS NOT NULL AND lon IS NOT NULL
    GROUP BY 1, 2, 3
), arrest_cells AS (
    SELECT area_name AS area, round(lat * 10000) / 10000 AS lat, round(lon * 10000) / 10000 AS lon, COUNT(*) AS arrests
    FROM valid_arrests WHERE lat IS NOT NULL AND lon IS NOT NULL
    GROUP BY 1, 2, 3
), cells AS (
    SELECT COALESCE(c.area, a.area) AS area, COALESCE(c.lat, a.lat) AS lat, COALESCE(c.lon, a.lon) AS lon,
           c.crimes, a.arrests
    FROM crime_cells c FULL OUTER JOIN arrest_cells a
      ON c.area = a.area AND c.lat = a.lat AND c.lon = a.lon
), grid AS (
    SELECT *, round(CAST(COALESCE(arrests, 0) + 1 AS DOUBLE) / CAST(COALESCE(crimes, 0) + 1 AS DOUBLE) * 1000) / 1000 AS arrest_ratio
    FROM cells
)
SELECT area, rank, lat, lon, crimes, arrests, arrest_ratio FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY area ORDER BY arrest_ratio DESC, lat ASC NULLS LAST, lon ASC NULLS LAST,
                                      crimes ASC NULLS LAST, arrests ASC NULLS LAST) AS INTEGER) AS rank
    FROM grid
) WHERE rank <= 5
