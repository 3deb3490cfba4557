-- Song ids on several records: exact repeats (one variant) or conflicts.
WITH v AS (
    SELECT song_id, count(*) AS variants FROM (SELECT DISTINCT * FROM song_records) GROUP BY song_id
)
SELECT s.song_id, count(*) AS records, any_value(v.variants) AS variants, count(DISTINCT s.title) AS titles,
       count(DISTINCT s.duration) AS durations
FROM song_records s JOIN v USING (song_id)
GROUP BY s.song_id HAVING count(*) > 1
