-- Song dimension: distinct song attributes, durations truncated to whole seconds.
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
       CAST(trunc(duration) AS DECIMAL(18,0)) AS duration
FROM song_records
WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
