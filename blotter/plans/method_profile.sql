-- Share of each method code among the crimes of a type, compared with its share among all crimes.
WITH reports AS (
    SELECT crm_cd, list_distinct(regexp_extract_all(mocodes, '\S+')) AS codes
    FROM (SELECT * FROM crime_2010 UNION ALL SELECT * FROM crime_2020)
    WHERE vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F') AND regexp_matches(mocodes, '\S')
), types AS (
    SELECT crm_cd, count(*) AS of_type FROM reports GROUP BY crm_cd
), used AS (
    SELECT crm_cd, unnest(codes) AS method FROM reports
), counts AS (
    SELECT crm_cd, method, count(*) AS crimes, sum(count(*)) OVER (PARTITION BY method) AS of_method FROM used GROUP BY crm_cd, method
)
SELECT c.crm_cd, method, crimes, crimes / of_type AS share, crimes / of_type * (SELECT count(*) FROM reports) / of_method AS lift
FROM counts c JOIN types t ON c.crm_cd IS NOT DISTINCT FROM t.crm_cd
