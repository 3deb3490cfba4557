-- Per session: owners, events, plays, time span and listened whole seconds.
SELECT session_id, count(DISTINCT user_id) AS users,
       min(user_id) FILTER (WHERE user_id IS NOT NULL AND user_id <> '') AS user_id,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       min(ts) AS start_ts, max(ts) AS end_ts, (max(ts) - min(ts)) / 1000.0 AS seconds,
       CAST(coalesce(sum(CAST(trunc(length) AS BIGINT)) FILTER (WHERE page = 'NextSong'), 0) AS BIGINT) AS listened
FROM app_events WHERE session_id IS NOT NULL
GROUP BY session_id
