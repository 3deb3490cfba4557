-- User dimension: distinct user attributes of events that carry a user id.
SELECT DISTINCT user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM app_events
WHERE user_id IS NOT NULL
