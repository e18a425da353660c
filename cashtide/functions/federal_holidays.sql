-- US federal holidays of 2023 to 2027, with the weekdays on which they are observed.
WITH days AS (
    SELECT day::DATE AS day, ['01-01', '06-19', '07-04', '11-11', '12-25'] AS fixed
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS span(day)
)
SELECT 'federal' AS calendar, day AS holiday_date
FROM days
WHERE strftime(day, '%m-%d') IN fixed
   OR isodow(day) = 5 AND strftime(day + 1, '%m-%d') IN fixed
   OR isodow(day) = 1 AND strftime(day - 1, '%m-%d') IN fixed
   OR isodow(day) = 1 AND month(day) = 5 AND month(day + 7) = 6
   OR [month(day), isodow(day), (day(day) + 6) // 7] IN ([1, 1, 3], [2, 1, 3], [9, 1, 1], [10, 1, 2], [11, 4, 4])
