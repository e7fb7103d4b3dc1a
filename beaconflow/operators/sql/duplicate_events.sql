-- Groups of stored rows equal in every column but batch_id, with their copies and batches.
WITH g AS (
  SELECT * EXCLUDE (batch_id), count(*) AS copies, count(DISTINCT batch_id) AS batches
  FROM tracked_events
  GROUP BY ALL
)
SELECT user_id, session_id, event_type, event_time, copies, batches FROM g WHERE copies > 1
