-- Daily events, distinct users and 404 errors per page and auth state.
SELECT CAST(make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS DATE) AS day, page, auth, count(*) AS events, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE status = 404) AS errors
FROM app_events WHERE ts IS NOT NULL
GROUP BY 1, 2, 3
