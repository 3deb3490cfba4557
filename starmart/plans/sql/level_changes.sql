-- Upgrades, downgrades and other level changes per UTC day of the new period.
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
    SELECT user_id, period, min(level) AS level, min(ts) AS from_ts FROM numbered GROUP BY 1, 2
), changes AS (
    SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY period) AS prev_level FROM periods
)
SELECT CAST(make_timestamp(((from_ts - ((from_ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS DATE) AS day,
       count(*) FILTER (WHERE prev_level = 'free' AND level = 'paid') AS upgrades,
       count(*) FILTER (WHERE prev_level = 'paid' AND level = 'free') AS downgrades,
       count(*) FILTER (WHERE NOT (prev_level = 'free' AND level = 'paid') AND NOT (prev_level = 'paid' AND level = 'free')) AS other_changes,
       count(DISTINCT user_id) AS users
FROM changes WHERE prev_level IS NOT NULL
GROUP BY 1
