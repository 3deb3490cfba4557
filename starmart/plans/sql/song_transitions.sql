-- Consecutive (song, artist) pairs within a session, over distinct play rows.
WITH plays AS (
    SELECT DISTINCT * FROM app_events
    WHERE page = 'NextSong' AND session_id IS NOT NULL AND ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
), seq AS (
    SELECT session_id, song, artist,
           lag(song) OVER w AS from_song, lag(artist) OVER w AS from_artist, row_number() OVER w AS rn
    FROM plays
    WINDOW w AS (PARTITION BY session_id ORDER BY ts NULLS FIRST, itemInSession NULLS FIRST, song NULLS FIRST, artist NULLS FIRST)
)
SELECT from_song, from_artist, song AS to_song, artist AS to_artist, count(*) AS transitions,
       count(DISTINCT session_id) AS sessions
FROM seq WHERE rn > 1
GROUP BY 1, 2, 3, 4
