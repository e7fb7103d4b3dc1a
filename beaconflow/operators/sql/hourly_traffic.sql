-- Events and users per UTC hour and site (host without case or port).
SELECT date_trunc('hour', timezone('UTC', event_time)) AS hour,
       regexp_replace(lower(host), ':[0-9]*$', '') AS site,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM tracked_events
GROUP BY 1, 2
