-- Monthly shares of artists in all plays, and on average in each listener's plays.
WITH plays AS (
    SELECT DISTINCT (ts - ((ts % 1000) + 1000) % 1000) // 1000 AS second, user_id, session_id, song, artist, length
    FROM app_events WHERE page = 'NextSong' AND user_id <> '' AND session_id IS NOT NULL AND ts IS NOT NULL
), ranked AS (
    SELECT p.*, s.artist_id, row_number() OVER (
               PARTITION BY second, user_id, session_id, song, artist, length
               ORDER BY CASE WHEN length IS NULL OR isnan(length) THEN 0 ELSE abs(length - duration) END, s.song_id, s.artist_id) AS place
    FROM plays p JOIN song_records s ON p.song = s.title AND p.artist = s.artist_name AND trunc(s.duration) > 0
), credited AS (
    SELECT CAST(date_trunc('month', make_timestamp(second * 1000000)) AS DATE) AS month, user_id, artist_id FROM ranked WHERE place = 1
), own AS (
    SELECT month, user_id, count(*) AS n FROM credited GROUP BY ALL
), months AS (
    SELECT month, sum(n) AS n, count(*) AS listeners FROM own GROUP BY ALL
), parts AS (
    SELECT month, user_id, artist_id, count(*) AS n FROM credited GROUP BY ALL
)
SELECT p.month, artist_id, CAST(sum(p.n) AS BIGINT) AS plays, count(*) AS listeners,
       CAST(sum(p.n) / any_value(m.n) AS DOUBLE) AS pool_share, sum(p.n / o.n) / any_value(m.listeners) AS listener_share
FROM parts p JOIN own o USING (month, user_id) JOIN months m ON p.month = m.month
GROUP BY p.month, artist_id
