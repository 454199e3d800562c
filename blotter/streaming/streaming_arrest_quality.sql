-- The arrest checker's 16 measures over both arrest extracts as one stream.
WITH a AS (SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020), m AS (
    SELECT COUNT(report_id) - COUNT(DISTINCT report_id) AS unique_report_id,
           COUNT(*) FILTER (WHERE arrest_date IS NULL) AS null_arrest_date,
           COUNT(*) FILTER (WHERE arrest_time IS NULL) AS null_arrest_time,
           COUNT(*) FILTER (WHERE area_id IS NULL) AS null_area_id,
           COUNT(*) FILTER (WHERE area_name IS NULL) AS null_area_name,
           COUNT(*) FILTER (WHERE age = 0) AS zero_age,
           COUNT(*) FILTER (WHERE age < 0 OR age > 120) AS range_age,
           COUNT(DISTINCT sex_code) + MAX(CASE WHEN sex_code IS NULL THEN 1 ELSE 0 END) AS values_sex_code,
           COUNT(*) FILTER (WHERE descent_code IS NULL) AS null_descent_code,
           COUNT(DISTINCT arrest_type_code) + MAX(CASE WHEN arrest_type_code IS NULL THEN 1 ELSE 0 END) AS values_arrest_type_code,
           COUNT(*) FILTER (WHERE charge IS NULL) AS null_charge,
           COUNT(*) FILTER (WHERE disposition_description IS NULL) AS null_disposition_description,
           COUNT(*) FILTER (WHERE address IS NULL) AS null_address,
           COUNT(*) FILTER (WHERE lat IS NULL OR lat < 30 OR lat > 40) AS coordinates_lat,
           COUNT(*) FILTER (WHERE lon IS NULL OR lon < -120 OR lon > -110) AS coordinates_lon,
           COUNT(*) FILTER (WHERE location IS NULL) AS null_location
    FROM a
), rules AS (
    SELECT * FROM (VALUES
        ('unique', 'report_id', 'error'), ('null', 'arrest_date', 'error'), ('null', 'arrest_time', 'info'),
        ('null', 'area_id', 'info'), ('null', 'area_name', 'error'), ('zero', 'age', 'info'),
        ('range', 'age', 'info'), ('values', 'sex_code', 'info'), ('null', 'descent_code', 'error'),
        ('values', 'arrest_type_code', 'info'), ('null', 'charge', 'info'),
        ('null', 'disposition_description', 'info'), ('null', 'address', 'info'),
        ('coordinates', 'lat', 'info'), ('coordinates', 'lon', 'info'), ('null', 'location', 'info')
    ) AS t(rule, column_name, severity)
), measured AS (
    UNPIVOT m ON COLUMNS(*) INTO NAME measure VALUE observed
)
SELECT r.rule, r.column_name, r.severity, CAST(x.observed AS BIGINT) AS observed,
       r.severity = 'info' OR x.observed = 0 AS passed
FROM rules r JOIN measured x ON x.measure = r.rule || '_' || r.column_name
