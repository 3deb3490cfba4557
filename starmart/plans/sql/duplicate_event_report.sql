-- Per page: rows, distinct full rows and distinct (user, session, song, artist, second).
SELECT page, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM app_events x WHERE x.page IS NOT DISTINCT FROM a.page)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, session_id, song, artist, floor(ts / 1000) FROM app_events x
                              WHERE x.page IS NOT DISTINCT FROM a.page)) AS distinct_seconds
FROM app_events a GROUP BY page
