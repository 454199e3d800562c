-- Valid arrests whose report ID is on no other valid row, in the published layout.
WITH kept AS (
    SELECT * FROM (SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020)
    WHERE age BETWEEN 0 AND 120 AND sex_code IN ('M', 'F')
), repeated AS (
    SELECT report_id FROM kept GROUP BY report_id HAVING COUNT(*) > 1
)
SELECT report_id, report_type, CAST(area_id AS SMALLINT) AS area_id, area_name,
       CAST(reporting_district AS SMALLINT) AS reporting_district, CAST(age AS BIGINT) AS age, sex_code,
       descent_code, CAST(charge_group_code AS SMALLINT) AS charge_group_code, charge_group_description,
       arrest_type_code, charge, charge_description, disposition_description, address, cross_street,
       lat, lon, location, booking_location, booking_location_code,
       CAST(COALESCE(try_strptime(substr(arrest_date, 1, 10), '%Y-%m-%d'), try_strptime(substr(arrest_date, 1, 10), '%m/%d/%Y')) + to_hours(CAST(arrest_time AS INTEGER) // 100) + to_minutes(CAST(arrest_time AS INTEGER) % 100) AS TIMESTAMP) AS ArrestDateTime, CAST(COALESCE(try_strptime(substr(booking_date, 1, 10), '%Y-%m-%d'), try_strptime(substr(booking_date, 1, 10), '%m/%d/%Y')) + to_hours(CAST(booking_time AS INTEGER) // 100) + to_minutes(CAST(booking_time AS INTEGER) % 100) AS TIMESTAMP) AS BookingDateTime
FROM kept WHERE report_id NOT IN (SELECT report_id FROM repeated)
