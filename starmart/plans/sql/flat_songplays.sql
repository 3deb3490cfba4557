-- Song-play fact with attributes of the listener, song, artist and second.
WITH plays AS (
    SELECT make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS start_time,
           user_id, level, CAST(session_id AS VARCHAR) AS session_id, location,
           userAgent AS user_agent, song, artist
    FROM app_events
    WHERE page = 'NextSong' AND user_id IS NOT NULL AND session_id IS NOT NULL
), catalog AS (
    SELECT title, artist_name, song_id, artist_id
    FROM song_records
    WHERE trunc(duration) > 0 AND song_id IS NOT NULL AND artist_id IS NOT NULL
), facts AS (
    SELECT DISTINCT p.start_time, p.user_id, p.level, c.song_id, c.artist_id,
           p.session_id, p.location, p.user_agent
    FROM plays p JOIN catalog c ON p.song = c.title AND p.artist = c.artist_name
), numbered AS (
    SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST,
               level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST,
               session_id NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id,
           start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
    FROM facts
), users AS (
    SELECT user_id, firstName AS first_name, lastName AS last_name, gender FROM app_events WHERE user_id <> '' AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, level DESC NULLS LAST,
        firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST) = 1
), songs AS (
    SELECT song_id, artist_id, title, CAST(year AS INTEGER) AS release_year, CAST(trunc(duration) AS DECIMAL(18,0)) AS duration FROM song_records
    QUALIFY row_number() OVER (PARTITION BY song_id, artist_id
        ORDER BY title NULLS LAST, year NULLS LAST, trunc(duration) NULLS LAST) = 1
), artists AS (
    SELECT artist_id, min(artist_name) AS artist_name FROM song_records GROUP BY artist_id
)
SELECT n.*, first_name, last_name, gender, title, release_year, duration, artist_name,
       CAST(hour(start_time) AS INTEGER) AS hour, rpad(dayname(start_time), 9, ' ') AS weekday
FROM numbered n LEFT JOIN users USING (user_id) LEFT JOIN songs USING (song_id, artist_id) LEFT JOIN artists USING (artist_id)
