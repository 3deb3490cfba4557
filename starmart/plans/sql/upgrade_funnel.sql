-- Per UTC day: known users opening the upgrade page, submitting an upgrade, submitting a downgrade.
SELECT CAST(make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS DATE) AS day,
       count(DISTINCT user_id) FILTER (WHERE page = 'Upgrade') AS upgrade_views,
       count(DISTINCT user_id) FILTER (WHERE page = 'Submit Upgrade') AS upgrades,
       count(DISTINCT user_id) FILTER (WHERE page = 'Submit Downgrade') AS downgrades
FROM app_events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND user_id <> ''
GROUP BY 1
