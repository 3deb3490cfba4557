-- Per artist: songs, mean whole-second duration over distinct (song, duration)
-- pairs, first and last known release year, songs with an unknown year.
WITH dim AS (
    SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
           CAST(trunc(duration) AS DECIMAL(18,0)) AS duration
    FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
), pairs AS (
    SELECT DISTINCT artist_id, song_id, duration FROM dim
)
SELECT d.artist_id, count(DISTINCT d.song_id) AS songs,
       (SELECT avg(CAST(p.duration AS DOUBLE)) FROM pairs p WHERE p.artist_id = d.artist_id) AS avg_duration,
       CAST(min(d.year) FILTER (WHERE d.year > 0) AS INTEGER) AS first_year,
       CAST(max(d.year) FILTER (WHERE d.year > 0) AS INTEGER) AS last_year,
       count(DISTINCT d.song_id) FILTER (WHERE d.year IS NULL OR d.year = 0) AS unknown_year_songs
FROM dim d GROUP BY d.artist_id
