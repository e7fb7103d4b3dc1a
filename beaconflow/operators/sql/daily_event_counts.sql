-- Events and distinct users per UTC day and exact event type.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, event_type,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM tracked_events
GROUP BY 1, 2
