-- Users with overlapping sessions; spans end at gaps of over 30 minutes.
WITH gaps AS (
    SELECT user_id, session_id, ts,
           CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id, session_id ORDER BY ts) <= 1800000 THEN 0 ELSE 1 END AS starts
    FROM app_events WHERE user_id <> '' AND session_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id, session_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS span FROM gaps
), spans AS (
    SELECT user_id, session_id, min(ts) AS a, max(ts) AS b FROM numbered GROUP BY user_id, session_id, span HAVING min(ts) < max(ts)
), moments AS (
    SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS next
    FROM (SELECT user_id, a AS t FROM spans UNION SELECT user_id, b FROM spans)
), active AS (
    SELECT m.user_id, m.t, m.next, count(DISTINCT s.session_id) AS n
    FROM moments m JOIN spans s ON s.user_id = m.user_id AND s.a <= m.t AND m.t < s.b GROUP BY ALL
), shared AS (
    SELECT user_id, max(n) AS max_active, CAST(sum(next - t) AS BIGINT) AS shared_ms FROM active WHERE n > 1 GROUP BY user_id
), members AS (
    SELECT s.user_id, count(DISTINCT s.session_id) AS sessions
    FROM active x JOIN spans s ON s.user_id = x.user_id AND s.a <= x.t AND x.t < s.b WHERE x.n > 1 GROUP BY s.user_id
)
SELECT user_id, max_active, shared_ms, sessions FROM shared JOIN members USING (user_id)
