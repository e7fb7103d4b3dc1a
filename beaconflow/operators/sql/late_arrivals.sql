-- Stored rows that reached the server more than a day after the client recorded them.
SELECT user_id, session_id, event_type, client_event_time, server_event_time,
       (epoch_us(server_event_time) - epoch_us(client_event_time)) / 1e6 AS delay_seconds, day
FROM tracked_events
WHERE epoch_us(server_event_time) - epoch_us(client_event_time) > 86400000000
