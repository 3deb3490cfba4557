-- Declared keys of the star tables held by several rows, or NULL.  Fact ids
-- are unique by construction, so only dimensions can appear.
WITH users AS (
    SELECT DISTINCT user_id, firstName, lastName, gender, level FROM app_events WHERE user_id IS NOT NULL
), songs AS (
    SELECT DISTINCT song_id, title, artist_id, year, trunc(duration) AS duration
    FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
), artists AS (
    SELECT DISTINCT artist_id, artist_name, artist_location, trunc(artist_latitude) AS lat, trunc(artist_longitude) AS lon
    FROM song_records WHERE artist_id IS NOT NULL
), keys AS (
    SELECT 'users' AS table_name, user_id AS key_value FROM users
    UNION ALL SELECT 'songs', song_id FROM songs
    UNION ALL SELECT 'artists', artist_id FROM artists
)
SELECT table_name, key_value, count(*) AS row_count FROM keys
GROUP BY 1, 2 HAVING count(*) > 1 OR key_value IS NULL
