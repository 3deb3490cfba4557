-- Fact rows joined to the time dimension, counted per hour and level.
WITH facts AS (
    SELECT DISTINCT make_timestamp(((e.ts - ((e.ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS start_time,
           e.user_id, e.level, s.song_id, s.artist_id, CAST(e.session_id AS VARCHAR) AS session_id,
           e.location, e.userAgent AS user_agent
    FROM app_events e JOIN song_records s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong' AND e.user_id IS NOT NULL AND e.session_id IS NOT NULL
      AND trunc(s.duration) > 0 AND s.song_id IS NOT NULL AND s.artist_id IS NOT NULL
), seconds AS (
    SELECT DISTINCT make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS start_time FROM app_events WHERE ts IS NOT NULL
)
SELECT CAST(hour(t.start_time) AS INTEGER) AS hour, f.level, count(*) AS plays,
       count(DISTINCT f.user_id) AS users
FROM facts f JOIN seconds t ON f.start_time = t.start_time
GROUP BY 1, 2
