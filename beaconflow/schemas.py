"""Table layouts and fixed names of the tracking data model."""

from __future__ import annotations

# Base columns of the events table, in table order.
EVENT_BASE_COLUMNS = (
    "event_time", "event_type", "user_id", "session_id", "client_event_time",
    "server_event_time", "ip_address", "host", "path", "referrer", "user_agent",
)

# Columns of the identifies table, in table order. The schema never widens.
IDENTIFY_COLUMNS = (
    "event_time", "prev_user_id", "new_user_id", "session_id", "client_event_time",
    "server_event_time", "ip_address", "host", "path", "referrer", "user_agent",
)

TIME_COLUMNS = ("event_time", "client_event_time", "server_event_time")

# Storage-only partition columns added to every warehouse table.
PARTITION_COLUMNS = ("day", "batch_id")

# Property names the tracker script refuses in a track call (case-sensitive).
RESERVED_PROPERTY_KEYS = (
    "event_type", "properties", "user_id", "session_id", "path", "client_event_time",
)

# Request outcomes, in the order the collection API checks them.
OUTCOME_STATUS = {
    "preflight": 200,
    "bad_method": 400,
    "bad_route": 400,
    "bad_body": 400,
    "missing_key": 500,
    "bad_key": 500,
    "bad_timestamp": 200,
    "event": 200,
    "identify": 200,
}

REQUESTS_SCHEMA = (
    "request_id bigint, received_at timestamp, http_method string, route string, "
    "source_ip string, origin string, body string"
)
STREAM_RECORDS_SCHEMA = (
    "sequence_number bigint, shard_id string, partition_key string, "
    "approximate_arrival timestamp, data string"
)
CLIENT_ACTIONS_SCHEMA = (
    "client_id string, seq bigint, action_time timestamp, action string, url string, "
    "referrer string, user_agent string, cookie string, event_type string, "
    "properties string, new_user_id string"
)
