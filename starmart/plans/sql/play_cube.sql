-- Fact rows by month, level and the user's latest gender, with all subtotals.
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
), genders AS (
    SELECT user_id, gender FROM app_events WHERE user_id <> '' AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, level DESC NULLS LAST,
        firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST) = 1
), described AS (
    SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, level, gender, user_id
    FROM facts LEFT JOIN genders USING (user_id)
)
SELECT month, level, gender, grouping(month) = 1 AS all_months, grouping(level) = 1 AS all_levels,
       grouping(gender) = 1 AS all_genders, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM described GROUP BY CUBE (month, level, gender)
