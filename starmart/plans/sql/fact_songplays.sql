-- Song-play fact: distinct play events matched to catalog songs by exact title
-- and artist name, numbered 0, 1, 2 ... in column order with NULLs first.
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
)
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST,
           level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST,
           session_id NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM facts
