-- Consecutive Pageview pairs within sessions (equal session, time and path counted once).
WITH v AS (SELECT DISTINCT session_id, event_time, path FROM tracked_events
           WHERE event_type = 'Pageview' AND session_id IS NOT NULL),
     p AS (SELECT session_id, path AS from_path, lead(path) OVER w AS to_path, lead(1) OVER w AS has_next
           FROM v WINDOW w AS (PARTITION BY session_id ORDER BY event_time, path NULLS FIRST))
SELECT from_path, to_path, count(*) AS transitions, count(DISTINCT session_id) AS sessions
FROM p WHERE has_next IS NOT NULL GROUP BY 1, 2
