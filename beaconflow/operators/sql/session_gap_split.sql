-- Visits within each session; a pause of more than 30 minutes begins a new one.
WITH s AS (SELECT session_id, event_time, event_type,
                  event_time - lag(event_time) OVER (PARTITION BY session_id ORDER BY event_time) AS pause
           FROM site_events WHERE session_id IS NOT NULL),
     v AS (SELECT *, sum(CASE WHEN pause <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
                     OVER (PARTITION BY session_id ORDER BY event_time) AS visit FROM s)
SELECT session_id, CAST(visit AS INTEGER) AS visit, min(event_time) AS start_time, max(event_time) AS end_time,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'Pageview') AS pageviews
FROM v GROUP BY session_id, visit
