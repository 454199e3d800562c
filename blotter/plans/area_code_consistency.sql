-- Area number and name pairings across all four extracts.
WITH pairs AS (
    SELECT area AS area_id, area_name, true AS is_crime FROM crime_2010
    UNION ALL SELECT area, area_name, true FROM crime_2020
    UNION ALL SELECT area_id, area_name, false FROM arrest_2010
    UNION ALL SELECT area_id, area_name, false FROM arrest_2020
), counted AS (
    SELECT area_id, area_name, COUNT(*) FILTER (WHERE is_crime) AS crime_rows,
           COUNT(*) FILTER (WHERE NOT is_crime) AS arrest_rows
    FROM pairs GROUP BY area_id, area_name
)
SELECT c.area_id, c.area_name, c.crime_rows, c.arrest_rows,
       (SELECT COUNT(DISTINCT p.area_name) FROM pairs p WHERE p.area_id IS NOT DISTINCT FROM c.area_id) AS names_for_id
FROM counted c
