-- Artist dimension: distinct artist attributes, coordinates truncated to whole degrees.
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CAST(trunc(artist_latitude) AS DECIMAL(18,0)) AS latitude,
       CAST(trunc(artist_longitude) AS DECIMAL(18,0)) AS longitude
FROM song_records
WHERE artist_id IS NOT NULL
