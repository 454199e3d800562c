-- Nulls and filled values per file and column.
SELECT 'crime_2010' AS file, 'dr_no' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE dr_no IS NULL) AS nulls, COUNT(dr_no) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'date_rptd' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE date_rptd IS NULL) AS nulls, COUNT(date_rptd) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'date_occ' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE date_occ IS NULL) AS nulls, COUNT(date_occ) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'time_occ' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE time_occ IS NULL) AS nulls, COUNT(time_occ) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'area' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE area IS NULL) AS nulls, COUNT(area) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'area_name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE area_name IS NULL) AS nulls, COUNT(area_name) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'rpt_dist_no' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE rpt_dist_no IS NULL) AS nulls, COUNT(rpt_dist_no) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'part_1_2' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE part_1_2 IS NULL) AS nulls, COUNT(part_1_2) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'crm_cd' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE crm_cd IS NULL) AS nulls, COUNT(crm_cd) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'crm_cd_desc' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE crm_cd_desc IS NULL) AS nulls, COUNT(crm_cd_desc) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'mocodes' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE mocodes IS NULL) AS nulls, COUNT(mocodes) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'vict_age' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE vict_age IS NULL) AS nulls, COUNT(vict_age) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'vict_sex' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE vict_sex IS NULL) AS nulls, COUNT(vict_sex) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'vict_descent' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE vict_descent IS NULL) AS nulls, COUNT(vict_descent) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'premis_cd' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE premis_cd IS NULL) AS nulls, COUNT(premis_cd) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'premis_desc' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE premis_desc IS NULL) AS nulls, COUNT(premis_desc) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'weapon_used_cd' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE weapon_used_cd IS NULL) AS nulls, COUNT(weapon_used_cd) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'weapon_desc' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE weapon_desc IS NULL) AS nulls, COUNT(weapon_desc) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'status' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE status IS NULL) AS nulls, COUNT(status) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'status_desc' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE status_desc IS NULL) AS nulls, COUNT(status_desc) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'crm_cd_1' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE crm_cd_1 IS NULL) AS nulls, COUNT(crm_cd_1) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'crm_cd_2' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE crm_cd_2 IS NULL) AS nulls, COUNT(crm_cd_2) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'crm_cd_3' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE crm_cd_3 IS NULL) AS nulls, COUNT(crm_cd_3) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'crm_cd_4' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE crm_cd_4 IS NULL) AS nulls, COUNT(crm_cd_4) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'location' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE location IS NULL) AS nulls, COUNT(location) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'cross_street' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE cross_street IS NULL) AS nulls, COUNT(cross_street) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'lat' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lat IS NULL) AS nulls, COUNT(lat) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2010' AS file, 'lon' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lon IS NULL) AS nulls, COUNT(lon) AS populated FROM crime_2010
UNION ALL
SELECT 'crime_2020' AS file, 'dr_no' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE dr_no IS NULL) AS nulls, COUNT(dr_no) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'date_rptd' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE date_rptd IS NULL) AS nulls, COUNT(date_rptd) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'date_occ' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE date_occ IS NULL) AS nulls, COUNT(date_occ) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'time_occ' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE time_occ IS NULL) AS nulls, COUNT(time_occ) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'area' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE area IS NULL) AS nulls, COUNT(area) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'area_name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE area_name IS NULL) AS nulls, COUNT(area_name) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'rpt_dist_no' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE rpt_dist_no IS NULL) AS nulls, COUNT(rpt_dist_no) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'part_1_2' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE part_1_2 IS NULL) AS nulls, COUNT(part_1_2) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'crm_cd' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE crm_cd IS NULL) AS nulls, COUNT(crm_cd) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'crm_cd_desc' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE crm_cd_desc IS NULL) AS nulls, COUNT(crm_cd_desc) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'mocodes' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE mocodes IS NULL) AS nulls, COUNT(mocodes) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'vict_age' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE vict_age IS NULL) AS nulls, COUNT(vict_age) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'vict_sex' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE vict_sex IS NULL) AS nulls, COUNT(vict_sex) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'vict_descent' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE vict_descent IS NULL) AS nulls, COUNT(vict_descent) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'premis_cd' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE premis_cd IS NULL) AS nulls, COUNT(premis_cd) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'premis_desc' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE premis_desc IS NULL) AS nulls, COUNT(premis_desc) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'weapon_used_cd' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE weapon_used_cd IS NULL) AS nulls, COUNT(weapon_used_cd) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'weapon_desc' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE weapon_desc IS NULL) AS nulls, COUNT(weapon_desc) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'status' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE status IS NULL) AS nulls, COUNT(status) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'status_desc' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE status_desc IS NULL) AS nulls, COUNT(status_desc) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'crm_cd_1' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE crm_cd_1 IS NULL) AS nulls, COUNT(crm_cd_1) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'crm_cd_2' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE crm_cd_2 IS NULL) AS nulls, COUNT(crm_cd_2) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'crm_cd_3' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE crm_cd_3 IS NULL) AS nulls, COUNT(crm_cd_3) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'crm_cd_4' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE crm_cd_4 IS NULL) AS nulls, COUNT(crm_cd_4) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'location' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE location IS NULL) AS nulls, COUNT(location) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'cross_street' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE cross_street IS NULL) AS nulls, COUNT(cross_street) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'lat' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lat IS NULL) AS nulls, COUNT(lat) AS populated FROM crime_2020
UNION ALL
SELECT 'crime_2020' AS file, 'lon' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lon IS NULL) AS nulls, COUNT(lon) AS populated FROM crime_2020
UNION ALL
SELECT 'arrest_2010' AS file, 'report_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE report_id IS NULL) AS nulls, COUNT(report_id) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'report_type' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE report_type IS NULL) AS nulls, COUNT(report_type) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'arrest_date' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE arrest_date IS NULL) AS nulls, COUNT(arrest_date) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'arrest_time' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE arrest_time IS NULL) AS nulls, COUNT(arrest_time) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'area_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE area_id IS NULL) AS nulls, COUNT(area_id) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'area_name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE area_name IS NULL) AS nulls, COUNT(area_name) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'reporting_district' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE reporting_district IS NULL) AS nulls, COUNT(reporting_district) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'age' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE age IS NULL) AS nulls, COUNT(age) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'sex_code' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE sex_code IS NULL) AS nulls, COUNT(sex_code) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'descent_code' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE descent_code IS NULL) AS nulls, COUNT(descent_code) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'charge_group_code' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE charge_group_code IS NULL) AS nulls, COUNT(charge_group_code) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'charge_group_description' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE charge_group_description IS NULL) AS nulls, COUNT(charge_group_description) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'arrest_type_code' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE arrest_type_code IS NULL) AS nulls, COUNT(arrest_type_code) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'charge' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE charge IS NULL) AS nulls, COUNT(charge) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'charge_description' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE charge_description IS NULL) AS nulls, COUNT(charge_description) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'disposition_description' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE disposition_description IS NULL) AS nulls, COUNT(disposition_description) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'address' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE address IS NULL) AS nulls, COUNT(address) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'cross_street' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE cross_street IS NULL) AS nulls, COUNT(cross_street) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'lat' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lat IS NULL) AS nulls, COUNT(lat) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'lon' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lon IS NULL) AS nulls, COUNT(lon) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'location' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE location IS NULL) AS nulls, COUNT(location) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'booking_date' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE booking_date IS NULL) AS nulls, COUNT(booking_date) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'booking_time' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE booking_time IS NULL) AS nulls, COUNT(booking_time) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'booking_location' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE booking_location IS NULL) AS nulls, COUNT(booking_location) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2010' AS file, 'booking_location_code' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE booking_location_code IS NULL) AS nulls, COUNT(booking_location_code) AS populated FROM arrest_2010
UNION ALL
SELECT 'arrest_2020' AS file, 'report_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE report_id IS NULL) AS nulls, COUNT(report_id) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'report_type' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE report_type IS NULL) AS nulls, COUNT(report_type) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'arrest_date' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE arrest_date IS NULL) AS nulls, COUNT(arrest_date) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'arrest_time' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE arrest_time IS NULL) AS nulls, COUNT(arrest_time) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'area_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE area_id IS NULL) AS nulls, COUNT(area_id) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'area_name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE area_name IS NULL) AS nulls, COUNT(area_name) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'reporting_district' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE reporting_district IS NULL) AS nulls, COUNT(reporting_district) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'age' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE age IS NULL) AS nulls, COUNT(age) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'sex_code' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE sex_code IS NULL) AS nulls, COUNT(sex_code) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'descent_code' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE descent_code IS NULL) AS nulls, COUNT(descent_code) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'charge_group_code' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE charge_group_code IS NULL) AS nulls, COUNT(charge_group_code) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'charge_group_description' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE charge_group_description IS NULL) AS nulls, COUNT(charge_group_description) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'arrest_type_code' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE arrest_type_code IS NULL) AS nulls, COUNT(arrest_type_code) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'charge' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE charge IS NULL) AS nulls, COUNT(charge) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'charge_description' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE charge_description IS NULL) AS nulls, COUNT(charge_description) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'disposition_description' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE disposition_description IS NULL) AS nulls, COUNT(disposition_description) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'address' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE address IS NULL) AS nulls, COUNT(address) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'cross_street' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE cross_street IS NULL) AS nulls, COUNT(cross_street) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'lat' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lat IS NULL) AS nulls, COUNT(lat) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'lon' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lon IS NULL) AS nulls, COUNT(lon) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'location' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE location IS NULL) AS nulls, COUNT(location) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'booking_date' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE booking_date IS NULL) AS nulls, COUNT(booking_date) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'booking_time' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE booking_time IS NULL) AS nulls, COUNT(booking_time) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'booking_location' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE booking_location IS NULL) AS nulls, COUNT(booking_location) AS populated FROM arrest_2020
UNION ALL
SELECT 'arrest_2020' AS file, 'booking_location_code' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE booking_location_code IS NULL) AS nulls, COUNT(booking_location_code) AS populated FROM arrest_2020
