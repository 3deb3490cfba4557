-- Catalog songs and plays per release year (largest year of a song id).
WITH facts AS (
    SELECT DISTINCT make_timestamp(((e.ts - ((e.ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS start_time,
           e.user_id, e.level, s.song_id, s.artist_id, CAST(e.session_id AS VARCHAR) AS session_id,
           e.location, e.userAgent AS user_agent
    FROM app_events e JOIN song_records s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong' AND e.user_id IS NOT NULL AND e.session_id IS NOT NULL
      AND trunc(s.duration) > 0 AND s.song_id IS NOT NULL AND s.artist_id IS NOT NULL
), dim AS (
    SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
           CAST(trunc(duration) AS DECIMAL(18,0)) AS duration
    FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
), song_year AS (
    SELECT song_id, max(year) AS year FROM dim GROUP BY song_id
), plays AS (
    SELECT song_id, count(*) AS plays FROM facts GROUP BY song_id
)
SELECT y.year, count(*) AS songs, CAST(coalesce(sum(p.plays), 0) AS BIGINT) AS plays
FROM song_year y LEFT JOIN plays p ON p.song_id = y.song_id
GROUP BY y.year
