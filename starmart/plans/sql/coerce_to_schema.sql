-- The event log in the staging column types: text session ids, whole-second lengths.
SELECT artist, auth, firstName, gender, itemInSession, lastName,
       CAST(trunc(length) AS DECIMAL(18,0)) AS length, level, location, method, page, registration,
       CAST(session_id AS VARCHAR) AS session_id, song, status, ts, userAgent, user_id
FROM app_events
