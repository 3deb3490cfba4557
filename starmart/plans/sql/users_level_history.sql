-- Uninterrupted level periods per user in (ts, level) order.
WITH rows AS (
    SELECT user_id, ts, level FROM app_events
    WHERE user_id IS NOT NULL AND user_id <> '' AND ts IS NOT NULL AND level IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN lag(level) OVER w IS DISTINCT FROM level THEN 1 ELSE 0 END AS start
    FROM rows WINDOW w AS (PARTITION BY user_id ORDER BY ts, level)
), numbered AS (
    SELECT *, sum(start) OVER (PARTITION BY user_id ORDER BY ts, level ROWS UNBOUNDED PRECEDING) AS period
    FROM marked
), periods AS (
    SELECT user_id, period, min(level) AS level, min(ts) AS from_ts, count(*) AS events FROM numbered GROUP BY 1, 2
)
SELECT user_id, level,
       make_timestamp(((from_ts - ((from_ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS valid_from,
       make_timestamp(((lead(from_ts) OVER w - ((lead(from_ts) OVER w % 1000) + 1000) % 1000) // 1000) * 1000000) AS valid_to,
       events
FROM periods WINDOW w AS (PARTITION BY user_id ORDER BY period)
