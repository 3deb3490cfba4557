-- Each user's three most played artists, ties by artist, with their share.
WITH pairs AS (
    SELECT user_id, artist, count(*) AS plays FROM app_events
    WHERE page = 'NextSong' AND user_id IS NOT NULL AND user_id <> '' AND artist IS NOT NULL
    GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist) AS INTEGER) AS rank,
           CAST(plays AS DOUBLE) / sum(plays) OVER (PARTITION BY user_id) AS share
    FROM pairs
)
SELECT user_id, rank, artist, plays, share FROM ranked WHERE rank <= 3
