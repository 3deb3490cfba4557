-- Time dimension: each distinct event second with hour, day, ISO week, month,
-- calendar year and the blank-padded English weekday name.
WITH seconds AS (
    SELECT DISTINCT make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS start_time
    FROM app_events
    WHERE ts IS NOT NULL
)
SELECT start_time,
       CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year,
       rpad(dayname(start_time), 9, ' ') AS weekday
FROM seconds
