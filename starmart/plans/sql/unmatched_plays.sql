-- Plays matching no catalog record of at least one whole second, per
-- (song, artist), with whether a case- and blank-insensitive match exists.
WITH catalog AS (
    SELECT title, artist_name FROM song_records WHERE trunc(duration) > 0
), unmatched AS (
    SELECT song, artist, count(*) AS plays, count(DISTINCT user_id) AS users
    FROM app_events e
    WHERE page = 'NextSong'
      AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.title = e.song AND c.artist_name = e.artist)
    GROUP BY song, artist
)
SELECT u.song, u.artist, u.plays, u.users,
       EXISTS (SELECT 1 FROM catalog c WHERE lower(trim(c.title)) = lower(trim(u.song))
                                         AND lower(trim(c.artist_name)) = lower(trim(u.artist))) AS ci_match
FROM unmatched u
