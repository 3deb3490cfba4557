-- Users of each first-seen ISO week active in each later week.
WITH uw AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000)) AS DATE) AS week
    FROM app_events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND user_id <> ''
), cohorts AS (
    SELECT user_id, min(week) AS cohort FROM uw GROUP BY user_id
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort
)
SELECT c.cohort, CAST((uw.week - c.cohort) / 7 AS INTEGER) AS weeks_after, count(*) AS users,
       any_value(s.cohort_size) AS cohort_size
FROM uw JOIN cohorts c USING (user_id) JOIN sizes s ON s.cohort = c.cohort
GROUP BY 1, 2
