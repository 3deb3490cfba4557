-- The ten most played song ids by fact rows, ties by song id, with the
-- smallest catalog title of each id.
WITH facts AS (
    SELECT DISTINCT make_timestamp(((e.ts - ((e.ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS start_time,
           e.user_id, e.level, s.song_id, s.artist_id, CAST(e.session_id AS VARCHAR) AS session_id,
           e.location, e.userAgent AS user_agent
    FROM app_events e JOIN song_records s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong' AND e.user_id IS NOT NULL AND e.session_id IS NOT NULL
      AND trunc(s.duration) > 0 AND s.song_id IS NOT NULL AND s.artist_id IS NOT NULL
), per_song AS (
    SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM facts GROUP BY song_id
), best AS (
    SELECT *, row_number() OVER (ORDER BY plays DESC, song_id) AS rank FROM per_song
)
SELECT CAST(rank AS INTEGER) AS rank, b.song_id,
       (SELECT min(title) FROM song_records r WHERE r.song_id = b.song_id) AS title, plays, listeners
FROM best b WHERE rank <= 10
