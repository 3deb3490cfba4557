-- Fact rows with a time, counted per UTC hour of day and user location.
WITH facts AS (
    SELECT DISTINCT make_timestamp(((e.ts - ((e.ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS start_time,
           e.user_id, e.level, s.song_id, s.artist_id, CAST(e.session_id AS VARCHAR) AS session_id,
           e.location, e.userAgent AS user_agent
    FROM app_events e JOIN song_records s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong' AND e.user_id IS NOT NULL AND e.session_id IS NOT NULL
      AND trunc(s.duration) > 0 AND s.song_id IS NOT NULL AND s.artist_id IS NOT NULL
)
SELECT CAST(hour(start_time) AS INTEGER) AS hour, location, count(*) AS plays, count(DISTINCT user_id) AS users
FROM facts WHERE start_time IS NOT NULL
GROUP BY 1, 2
