-- Start, end, length, size, entry and exit page of every non-null session.
SELECT session_id,
       count(*) AS events,
       count(*) FILTER (WHERE event_type = 'Pageview') AS pageviews,
       min(event_time) AS start_time,
       max(event_time) AS end_time,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS duration_seconds,
       first(path ORDER BY event_time ASC, path ASC NULLS LAST) AS entry_path,
       first(path ORDER BY event_time DESC, path DESC NULLS LAST) AS exit_path,
       count(DISTINCT user_id) AS users
FROM tracked_events
WHERE session_id IS NOT NULL
GROUP BY session_id
