-- Distinct users per UTC month, paid at any time that month, and new that month.
WITH active AS (
    SELECT date_trunc('month', CAST(make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS DATE)) AS month, user_id, level, ts
    FROM app_events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND user_id <> ''
), firsts AS (
    SELECT user_id, min(ts) AS ts FROM active GROUP BY user_id
), new_users AS (
    SELECT date_trunc('month', CAST(make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS DATE)) AS month, count(*) AS n FROM firsts GROUP BY 1
)
SELECT CAST(a.month AS DATE) AS month, count(DISTINCT a.user_id) AS users,
       count(DISTINCT a.user_id) FILTER (WHERE a.level = 'paid') AS paid_users,
       CAST(coalesce(any_value(n.n), 0) AS BIGINT) AS new_users
FROM active a LEFT JOIN new_users n ON n.month = a.month
GROUP BY a.month
