-- Valid arrests per area and charge group, with the group's share of the area.
WITH valid_arrests AS (
    SELECT * FROM (SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020)
    WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
), g AS (
    SELECT area_name AS area, charge_group_description, COUNT(*) AS arrests
    FROM valid_arrests GROUP BY 1, 2
)
SELECT area, charge_group_description, arrests,
       CAST(arrests AS DOUBLE) / SUM(arrests) OVER (PARTITION BY area) AS share
FROM g
