-- Distinct listeners and plays per UTC minute.
SELECT date_trunc('minute', make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000)) AS minute, count(DISTINCT user_id) AS listeners, count(*) AS plays
FROM app_events
WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL AND user_id <> ''
GROUP BY 1
