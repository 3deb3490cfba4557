-- Log files holding lines whose UTC event day is before the day in the file name.
WITH parsed AS (
    SELECT path, CAST(regexp_extract(path, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_day,
           CAST(json_extract(line, '$.ts') AS BIGINT) AS ts
    FROM event_files
    WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.ts') IN ('BIGINT', 'UBIGINT')
), dated AS (
    SELECT path, file_day,
           file_day - CAST(make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS DATE) AS lag
    FROM parsed
)
SELECT path, file_day, count(*) AS lines, count(*) FILTER (WHERE lag > 0) AS late_lines,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM dated GROUP BY path, file_day HAVING count(*) FILTER (WHERE lag > 0) > 0
