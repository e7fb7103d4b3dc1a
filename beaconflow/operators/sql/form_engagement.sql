-- Per UTC day, sessions touching and submitting forms, and form event counts.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
       count(DISTINCT session_id) FILTER (WHERE event_type = 'Form Field Focused') AS focused_sessions,
       count(DISTINCT session_id) FILTER (WHERE event_type = 'Form Submitted') AS submitted_sessions,
       count(*) FILTER (WHERE event_type = 'Form Field Focused') AS focus_events,
       count(*) FILTER (WHERE event_type = 'Form Field Blurred') AS blur_events,
       count(*) FILTER (WHERE event_type = 'Form Submitted') AS submit_events
FROM tracked_events
WHERE session_id IS NOT NULL
  AND event_type IN ('Form Field Focused', 'Form Field Blurred', 'Form Submitted')
GROUP BY 1
