-- NULL, empty-string and distinct-value counts of every event column.
SELECT 'artist' AS column_name, count(*) AS rows, count(*) - count("artist") AS nulls, CAST(count(*) FILTER (WHERE "artist" = '') AS BIGINT) AS empties, count(DISTINCT "artist") AS distinct_values FROM app_events
UNION ALL
SELECT 'auth' AS column_name, count(*) AS rows, count(*) - count("auth") AS nulls, CAST(count(*) FILTER (WHERE "auth" = '') AS BIGINT) AS empties, count(DISTINCT "auth") AS distinct_values FROM app_events
UNION ALL
SELECT 'firstName' AS column_name, count(*) AS rows, count(*) - count("firstName") AS nulls, CAST(count(*) FILTER (WHERE "firstName" = '') AS BIGINT) AS empties, count(DISTINCT "firstName") AS distinct_values FROM app_events
UNION ALL
SELECT 'gender' AS column_name, count(*) AS rows, count(*) - count("gender") AS nulls, CAST(count(*) FILTER (WHERE "gender" = '') AS BIGINT) AS empties, count(DISTINCT "gender") AS distinct_values FROM app_events
UNION ALL
SELECT 'itemInSession' AS column_name, count(*) AS rows, count(*) - count("itemInSession") AS nulls, CAST(0 AS BIGINT) AS empties, count(DISTINCT "itemInSession") AS distinct_values FROM app_events
UNION ALL
SELECT 'lastName' AS column_name, count(*) AS rows, count(*) - count("lastName") AS nulls, CAST(count(*) FILTER (WHERE "lastName" = '') AS BIGINT) AS empties, count(DISTINCT "lastName") AS distinct_values FROM app_events
UNION ALL
SELECT 'length' AS column_name, count(*) AS rows, count(*) - count("length") AS nulls, CAST(0 AS BIGINT) AS empties, count(DISTINCT "length") AS distinct_values FROM app_events
UNION ALL
SELECT 'level' AS column_name, count(*) AS rows, count(*) - count("level") AS nulls, CAST(count(*) FILTER (WHERE "level" = '') AS BIGINT) AS empties, count(DISTINCT "level") AS distinct_values FROM app_events
UNION ALL
SELECT 'location' AS column_name, count(*) AS rows, count(*) - count("location") AS nulls, CAST(count(*) FILTER (WHERE "location" = '') AS BIGINT) AS empties, count(DISTINCT "location") AS distinct_values FROM app_events
UNION ALL
SELECT 'method' AS column_name, count(*) AS rows, count(*) - count("method") AS nulls, CAST(count(*) FILTER (WHERE "method" = '') AS BIGINT) AS empties, count(DISTINCT "method") AS distinct_values FROM app_events
UNION ALL
SELECT 'page' AS column_name, count(*) AS rows, count(*) - count("page") AS nulls, CAST(count(*) FILTER (WHERE "page" = '') AS BIGINT) AS empties, count(DISTINCT "page") AS distinct_values FROM app_events
UNION ALL
SELECT 'registration' AS column_name, count(*) AS rows, count(*) - count("registration") AS nulls, CAST(count(*) FILTER (WHERE "registration" = '') AS BIGINT) AS empties, count(DISTINCT "registration") AS distinct_values FROM app_events
UNION ALL
SELECT 'session_id' AS column_name, count(*) AS rows, count(*) - count("session_id") AS nulls, CAST(0 AS BIGINT) AS empties, count(DISTINCT "session_id") AS distinct_values FROM app_events
UNION ALL
SELECT 'song' AS column_name, count(*) AS rows, count(*) - count("song") AS nulls, CAST(count(*) FILTER (WHERE "song" = '') AS BIGINT) AS empties, count(DISTINCT "song") AS distinct_values FROM app_events
UNION ALL
SELECT 'status' AS column_name, count(*) AS rows, count(*) - count("status") AS nulls, CAST(0 AS BIGINT) AS empties, count(DISTINCT "status") AS distinct_values FROM app_events
UNION ALL
SELECT 'ts' AS column_name, count(*) AS rows, count(*) - count("ts") AS nulls, CAST(0 AS BIGINT) AS empties, count(DISTINCT "ts") AS distinct_values FROM app_events
UNION ALL
SELECT 'userAgent' AS column_name, count(*) AS rows, count(*) - count("userAgent") AS nulls, CAST(count(*) FILTER (WHERE "userAgent" = '') AS BIGINT) AS empties, count(DISTINCT "userAgent") AS distinct_values FROM app_events
UNION ALL
SELECT 'user_id' AS column_name, count(*) AS rows, count(*) - count("user_id") AS nulls, CAST(count(*) FILTER (WHERE "user_id" = '') AS BIGINT) AS empties, count(DISTINCT "user_id") AS distinct_values FROM app_events
