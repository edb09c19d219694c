SELECT TIMESTAMP '2026-02-27 00:00:00' + to_hours(number - 1) AS date_hour,
    number AS generated_number
FROM generate_series(1, 264) numbers (number)
