-- Each play with catalog candidates credited to the one of nearest duration.
WITH plays AS (
    SELECT DISTINCT (ts - ((ts % 1000) + 1000) % 1000) // 1000 AS second, user_id, session_id, song, artist, length
    FROM app_events WHERE page = 'NextSong' AND user_id IS NOT NULL AND session_id IS NOT NULL
), candidates AS (
    SELECT DISTINCT p.*, s.song_id,
           CASE WHEN length IS NULL OR isnan(length) THEN 0 ELSE abs(length - duration) END AS apart
    FROM plays p JOIN song_records s ON p.song = s.title AND p.artist = s.artist_name AND trunc(s.duration) > 0
), ranked AS (
    SELECT *, row_number() OVER (play ORDER BY apart, song_id) AS place,
           min(song_id) OVER play <> max(song_id) OVER play AS contested
    FROM candidates WINDOW play AS (PARTITION BY second, user_id, session_id, song, artist, length)
)
SELECT song_id, count(*) AS plays, count(*) FILTER (contested) AS contested, count(DISTINCT user_id) AS listeners
FROM ranked WHERE place = 1 GROUP BY song_id
