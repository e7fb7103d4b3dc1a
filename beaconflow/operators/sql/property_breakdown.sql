-- Events and users for every non-null value of every custom property column.
WITH u AS (
  UNPIVOT (SELECT * EXCLUDE (event_time, event_type, session_id, client_event_time, server_event_time,
                             ip_address, host, path, referrer, user_agent, day, batch_id) FROM tracked_events)
  ON COLUMNS(* EXCLUDE (user_id)) INTO NAME property VALUE value
)
SELECT property, value, count(*) AS events, count(DISTINCT user_id) AS users FROM u GROUP BY 1, 2
