-- Each user's attributes from the latest event (ties: greatest level, names, gender).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, level DESC NULLS LAST,
               firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST) AS rn,
           min(ts) OVER (PARTITION BY user_id) AS first_ts
    FROM app_events WHERE user_id IS NOT NULL AND user_id <> '' AND ts IS NOT NULL
)
SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level,
       make_timestamp(((first_ts - ((first_ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS first_seen,
       make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS last_seen
FROM ranked WHERE rn = 1
