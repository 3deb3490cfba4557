-- Per user behaviour before the earliest cancellation, with the churn label.
WITH users AS (
    SELECT user_id,
           CAST(max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS INTEGER) AS label,
           min(ts) FILTER (WHERE page = 'Cancellation Confirmation') AS cut
    FROM app_events WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY user_id
), rows AS (
    SELECT e.*, u.label FROM app_events e JOIN users u USING (user_id)
    WHERE e.ts IS NOT NULL AND (u.cut IS NULL OR e.ts < u.cut)
)
SELECT u.user_id, u.label,
       count(r.ts) AS events,
       count(r.ts) FILTER (WHERE r.page = 'NextSong') AS plays,
       count(r.ts) FILTER (WHERE r.page = 'Thumbs Up') AS thumbs_up,
       count(r.ts) FILTER (WHERE r.page = 'Thumbs Down') AS thumbs_down,
       count(r.ts) FILTER (WHERE r.page = 'Add to Playlist') AS playlist_adds,
       count(r.ts) FILTER (WHERE r.page = 'Roll Advert') AS adverts,
       count(DISTINCT r.session_id) AS sessions,
       count(r.ts) FILTER (WHERE r.level = 'paid') AS paid_events,
       (max(r.ts) - min(r.ts)) / 86400000.0 AS span_days
FROM users u LEFT JOIN rows r ON r.user_id = u.user_id
GROUP BY u.user_id, u.label
