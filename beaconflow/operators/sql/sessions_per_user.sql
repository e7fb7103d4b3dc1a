-- Users by their number of distinct non-null sessions.
WITH u AS (SELECT user_id, count(DISTINCT session_id) AS sessions FROM tracked_events GROUP BY user_id)
SELECT sessions, count(*) AS users FROM u GROUP BY sessions
