-- Share of sessions per start day whose only row is a Pageview (replayed copies once).
WITH r AS (SELECT DISTINCT * EXCLUDE (batch_id) FROM tracked_events WHERE session_id IS NOT NULL),
     s AS (SELECT session_id, min(event_time) AS st, count(*) AS n, bool_or(event_type = 'Pageview') AS v
           FROM r GROUP BY session_id)
SELECT CAST(timezone('UTC', st) AS DATE) AS day, count(*) AS sessions,
       count(*) FILTER (WHERE n = 1 AND v) AS bounced_sessions,
       count(*) FILTER (WHERE n = 1 AND v) / count(*) AS bounce_rate
FROM s GROUP BY 1
