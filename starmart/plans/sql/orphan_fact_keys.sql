-- Fact keys absent from their dimension (none on a consistent star).
WITH facts AS (
    SELECT DISTINCT make_timestamp(((e.ts - ((e.ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS start_time,
           e.user_id, e.level, s.song_id, s.artist_id, CAST(e.session_id AS VARCHAR) AS session_id,
           e.location, e.userAgent AS user_agent
    FROM app_events e JOIN song_records s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong' AND e.user_id IS NOT NULL AND e.session_id IS NOT NULL
      AND trunc(s.duration) > 0 AND s.song_id IS NOT NULL AND s.artist_id IS NOT NULL
), users AS (SELECT DISTINCT user_id FROM app_events WHERE user_id IS NOT NULL),
songs AS (SELECT DISTINCT song_id FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL),
artists AS (SELECT DISTINCT artist_id FROM song_records WHERE artist_id IS NOT NULL),
seconds AS (SELECT DISTINCT make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS start_time FROM app_events WHERE ts IS NOT NULL)
SELECT 'users' AS dimension, user_id AS key_value, count(*) AS fact_rows FROM facts
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) GROUP BY 2
UNION ALL
SELECT 'songs', song_id, count(*) FROM facts WHERE song_id NOT IN (SELECT song_id FROM songs) GROUP BY 2
UNION ALL
SELECT 'artists', artist_id, count(*) FROM facts WHERE artist_id NOT IN (SELECT artist_id FROM artists) GROUP BY 2
UNION ALL
SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S'), count(*) FROM facts
WHERE start_time IS NOT NULL AND start_time NOT IN (SELECT start_time FROM seconds) GROUP BY 2
