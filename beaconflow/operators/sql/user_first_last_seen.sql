-- One row per user id: first and last seen, events, sessions, active days, last host.
SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS events,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) AS active_days,
       first(host ORDER BY event_time DESC, host DESC NULLS LAST) AS last_host
FROM tracked_events
GROUP BY user_id
