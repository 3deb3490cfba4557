-- Plays by the whole weeks since the level period that holds them began.
WITH rows AS (
    SELECT user_id, ts, level FROM app_events
    WHERE user_id <> '' AND ts IS NOT NULL AND level IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN lag(level) OVER w IS DISTINCT FROM level THEN 1 ELSE 0 END AS start
    FROM rows WINDOW w AS (PARTITION BY user_id ORDER BY ts, level)
), numbered AS (
    SELECT *, sum(start) OVER (PARTITION BY user_id ORDER BY ts, level ROWS UNBOUNDED PRECEDING) AS period FROM marked
), starts AS (
    SELECT user_id, period, min(level) AS level, make_timestamp((min(ts) - ((min(ts) % 1000) + 1000) % 1000) * 1000) AS since
    FROM numbered GROUP BY 1, 2
), periods AS (
    SELECT *, lag(level) OVER w AS was, lead(since) OVER w AS until FROM starts WINDOW w AS (PARTITION BY user_id ORDER BY period)
), facts AS (
    SELECT DISTINCT make_timestamp((ts - ((ts % 1000) + 1000) % 1000) * 1000) AS start_time, e.user_id, level,
           s.song_id, s.artist_id, session_id, location, userAgent
    FROM app_events e JOIN song_records s ON e.song = s.title AND e.artist = s.artist_name AND trunc(s.duration) > 0
    WHERE page = 'NextSong' AND e.user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
), placed AS (
    SELECT f.user_id, start_time, since,
           CASE WHEN was IS NULL THEN 'none' WHEN was = 'free' AND p.level = 'paid' THEN 'upgrade'
                WHEN was = 'paid' AND p.level = 'free' THEN 'downgrade' ELSE 'other' END AS change
    FROM facts f LEFT JOIN periods p ON f.user_id = p.user_id AND since <= start_time AND (until IS NULL OR until > start_time)
)
SELECT change, CAST(CASE WHEN change <> 'none' THEN CAST(epoch(start_time - since) AS BIGINT) // 604800 END AS INT) AS week,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM placed GROUP BY ALL
