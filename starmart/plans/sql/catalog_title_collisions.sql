-- (title, artist name) pairs of playable records carried by several song ids.
SELECT title, artist_name, count(DISTINCT song_id) AS song_ids, count(DISTINCT artist_id) AS artist_ids,
       count(*) AS records
FROM song_records
WHERE title IS NOT NULL AND artist_name IS NOT NULL AND trunc(duration) > 0
GROUP BY title, artist_name
HAVING count(DISTINCT song_id) > 1
