-- (song, artist) pairs with at least a 0.001 share of all plays, exact counts.
WITH plays AS (
    SELECT song, artist FROM app_events WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
)
SELECT song, artist, count(*) AS plays_est FROM plays
GROUP BY song, artist
HAVING count(*) >= 0.001 * (SELECT count(*) FROM plays)
