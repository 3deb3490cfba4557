-- Per UTC day: plays, plays matching a catalog record of at least one whole
-- second by exact title and artist name, and their share.
WITH keys AS (
    SELECT DISTINCT title, artist_name FROM song_records WHERE trunc(duration) > 0
), plays AS (
    SELECT CAST(make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS DATE) AS day, song, artist FROM app_events WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT day, count(*) AS plays, count(k.title) AS matched_plays, count(k.title) / count(*) AS match_rate
FROM plays p LEFT JOIN keys k ON k.title = p.song AND k.artist_name = p.artist
GROUP BY day
