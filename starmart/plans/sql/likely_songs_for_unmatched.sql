-- Every unmatched (song, artist) compared with every catalog record by common words.
WITH catalog AS (
    SELECT DISTINCT song_id, title, artist_name,
           list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+')) AS t,
           list_distinct(regexp_extract_all(lower(artist_name), '[\p{L}\p{M}\p{Nd}]+')) AS a
    FROM song_records WHERE trunc(duration) > 0 AND title IS NOT NULL AND artist_name IS NOT NULL
), unmatched AS (
    SELECT song, artist, count(*) AS plays,
           list_distinct(regexp_extract_all(lower(song), '[\p{L}\p{M}\p{Nd}]+')) AS t,
           list_distinct(regexp_extract_all(lower(artist), '[\p{L}\p{M}\p{Nd}]+')) AS a
    FROM app_events e
    WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.title = e.song AND c.artist_name = e.artist)
    GROUP BY song, artist
), compared AS (
    SELECT u.song, u.artist, plays, song_id, title, artist_name, least(
        len(list_intersect(u.t, c.t)) / len(list_distinct(list_concat(u.t, c.t))),
        len(list_intersect(u.a, c.a)) / len(list_distinct(list_concat(u.a, c.a)))) AS similarity
    FROM unmatched u JOIN catalog c ON list_has_any(u.t, c.t) AND list_has_any(u.a, c.a)
)
SELECT * FROM compared WHERE similarity >= 0.5
QUALIFY row_number() OVER (PARTITION BY song, artist ORDER BY similarity DESC, song_id, title, artist_name) = 1
