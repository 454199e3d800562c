-- Booking timestamp of every arrest row.
SELECT report_id, CAST(COALESCE(try_strptime(substr(booking_date, 1, 10), '%Y-%m-%d'), try_strptime(substr(booking_date, 1, 10), '%m/%d/%Y')) + to_hours(CAST(booking_time AS INTEGER) // 100) + to_minutes(CAST(booking_time AS INTEGER) % 100) AS TIMESTAMP) AS BookingDateTime
FROM (SELECT * FROM arrest_2010 UNION ALL SELECT * FROM arrest_2020)
