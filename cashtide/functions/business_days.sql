-- One calendar's labels and moves for 2022 to 2028, and for the whole weeks around any other holiday.
WITH holidays AS (
    SELECT holiday_date FROM {{holiday_calendar}} WHERE calendar = '{{calendar}}'
), days AS (
    SELECT DATE '2021-12-27' + n::INT AS day FROM range(2563) AS steps(n)
    UNION
    SELECT holiday_date + (n - isodow(holiday_date))::INT FROM holidays, range(-6, 9) AS steps(n)
), labelled AS (
    SELECT day, CASE WHEN isodow(day) > 5 THEN dayname(day)
                     WHEN day IN (FROM holidays) THEN 'Holiday' END AS day_label
    FROM days
), moved AS (
    SELECT *, min(day) FILTER (day_label IS NULL) OVER (ORDER BY day DESC) AS following_date FROM labelled
)
SELECT '{{calendar}}' AS calendar, own.day AS calendar_date, own.day_label, own.following_date,
       CASE WHEN isodow(start.day) = 5 AND start.day_label = 'Holiday' AND eve.day_label IS NULL
            THEN eve.day ELSE start.following_date END AS adjusted_date,
       own.day + CASE isodow(own.day) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END AS rolled_date
FROM moved own
JOIN moved start ON start.day = own.day - (isodow(own.day) = 6)::INT
LEFT JOIN moved eve ON eve.day = start.day - 1
