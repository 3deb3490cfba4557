-- Artist ids whose records disagree on name, location or coordinates.
WITH v AS (
    SELECT artist_id, count(*) AS variants FROM (
        SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_records
    ) GROUP BY artist_id
)
SELECT s.artist_id, any_value(v.variants) AS variants, count(DISTINCT s.artist_name) AS names,
       count(DISTINCT s.artist_location) AS locations, count(*) AS records
FROM song_records s JOIN v USING (artist_id)
WHERE v.variants > 1
GROUP BY s.artist_id
