-- Plays and whole seconds of logged play length per user and UTC day.
SELECT user_id, CAST(make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS DATE) AS day, count(*) AS plays,
       CAST(coalesce(sum(CAST(trunc(length) AS BIGINT)), 0) AS BIGINT) AS seconds
FROM app_events
WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1, 2
