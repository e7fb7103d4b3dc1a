SELECT day, user_id, count(*) AS events,
       count(*) FILTER (event_type = 'Pageview') AS pageviews,
       count(*) FILTER (event_type = 'Order Completed') AS orders,
       count(DISTINCT session_id) AS sessions, min(event_time) AS first_time, max(event_time) AS last_time
FROM (SELECT DISTINCT * EXCLUDE (batch_id) FROM tracked_events)
GROUP BY day, user_id
