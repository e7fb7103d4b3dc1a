-- Active users per UTC day split into first-time and returning users.
WITH a AS (SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS d FROM tracked_events),
     f AS (SELECT user_id, min(d) AS fd FROM a GROUP BY user_id)
SELECT a.d AS day, count(*) AS active_users,
       count(*) FILTER (WHERE a.d = f.fd) AS new_users,
       count(*) FILTER (WHERE a.d <> f.fd) AS returning_users
FROM a JOIN f USING (user_id)
GROUP BY a.d
