-- Distinct users, events and plays per UTC day and level.
SELECT CAST(make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS DATE) AS day, level, count(DISTINCT user_id) AS users, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM app_events
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND user_id <> ''
GROUP BY 1, 2
