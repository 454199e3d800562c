-- Headers of the older and newer extract of each kind, position by position.
WITH cols AS (
    SELECT table_name, column_name, ordinal_position AS pos FROM information_schema.columns
    WHERE table_name IN ('crime_2010', 'crime_2020', 'arrest_2010', 'arrest_2020')
), pairs AS (
    SELECT 'crime' AS kind, COALESCE(o.pos, n.pos) AS position, o.column_name AS older_header, n.column_name AS newer_header
    FROM (SELECT * FROM cols WHERE table_name = 'crime_2010') o
    FULL OUTER JOIN (SELECT * FROM cols WHERE table_name = 'crime_2020') n ON o.pos = n.pos
    UNION ALL
    SELECT 'arrest', COALESCE(o.pos, n.pos), o.column_name, n.column_name
    FROM (SELECT * FROM cols WHERE table_name = 'arrest_2010') o
    FULL OUTER JOIN (SELECT * FROM cols WHERE table_name = 'arrest_2020') n ON o.pos = n.pos
)
SELECT kind, CAST(position AS INTEGER) AS position, older_header, newer_header,
       COALESCE(replace(older_header, ' ', '') = replace(newer_header, ' ', ''), false) AS same_after_normalizing,
       COALESCE(older_header = newer_header, false) AS exact
FROM pairs
