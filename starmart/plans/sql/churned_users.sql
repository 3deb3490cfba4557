-- Cancelling users: earliest cancellation, its level, plays and active days before it.
WITH cancels AS (
    SELECT user_id, min(ts) AS cts FROM app_events
    WHERE page = 'Cancellation Confirmation' AND user_id IS NOT NULL AND user_id <> '' AND ts IS NOT NULL
    GROUP BY user_id
), lvl AS (
    SELECT c.user_id, min(e.level) AS level FROM cancels c JOIN app_events e
      ON e.user_id = c.user_id AND e.ts = c.cts AND e.page = 'Cancellation Confirmation'
    GROUP BY c.user_id
)
SELECT c.user_id, make_timestamp(((c.cts - ((c.cts % 1000) + 1000) % 1000) // 1000) * 1000000) AS cancelled_at,
       l.level,
       (SELECT count(*) FROM app_events e WHERE e.user_id = c.user_id AND e.page = 'NextSong' AND e.ts < c.cts) AS plays_before,
       (SELECT count(DISTINCT CAST(make_timestamp(((e.ts - ((e.ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS DATE))
          FROM app_events e WHERE e.user_id = c.user_id AND e.ts < c.cts) AS active_days
FROM cancels c JOIN lvl l USING (user_id)
