-- The current arrest extract with its dates and times folded into two timestamps.
SELECT * EXCLUDE (arrest_date, arrest_time, booking_date, booking_time),
       CAST(COALESCE(try_strptime(substr(arrest_date, 1, 10), '%Y-%m-%d'), try_strptime(substr(arrest_date, 1, 10), '%m/%d/%Y')) + to_hours(CAST(arrest_time AS INTEGER) // 100) + to_minutes(CAST(arrest_time AS INTEGER) % 100) AS TIMESTAMP) AS ArrestDateTime,
       CAST(COALESCE(try_strptime(substr(booking_date, 1, 10), '%Y-%m-%d'), try_strptime(substr(booking_date, 1, 10), '%m/%d/%Y')) + to_hours(CAST(booking_time AS INTEGER) // 100) + to_minutes(CAST(booking_time AS INTEGER) % 100) AS TIMESTAMP) AS BookingDateTime
FROM arrest_2020
