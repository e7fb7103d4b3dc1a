WITH cells AS (
    SELECT property, text FROM (SELECT * EXCLUDE (event_time, event_type, user_id, session_id, client_event_time, server_event_time,
        ip_address, host, path, referrer, user_agent, day, batch_id) FROM tracked_events)
    UNPIVOT INCLUDE NULLS (text FOR property IN (COLUMNS(*)))
), trimmed AS (
    SELECT property, nullif(regexp_replace(text, '^\s+|\s+$', '', 'g'), '') AS v FROM cells
), kinds AS (
    SELECT property, v,
        lower(v) IN ('true', 'false') AS is_boolean,
        regexp_full_match(v, '-?(0|[1-9][0-9]*)') AND TRY_CAST(v AS bigint) IS NOT NULL AS is_bigint,
        regexp_full_match(v, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v AS double)) AS is_double
    FROM trimmed
), counts AS (
    SELECT property, count(v) AS filled, count(*) FILTER (is_boolean) AS booleans, count(*) FILTER (is_bigint) AS bigints,
        count(*) FILTER (is_double) AS doubles
    FROM kinds GROUP BY property
), chosen AS (
    SELECT *, CASE WHEN filled = 0 THEN 'string' WHEN 10 * booleans >= 9 * filled THEN 'boolean' WHEN 10 * bigints >= 9 * filled THEN 'bigint'
        WHEN 10 * doubles >= 9 * filled THEN 'double' ELSE 'string' END AS data_type FROM counts
)
SELECT property, data_type, filled, CASE data_type WHEN 'boolean' THEN filled - booleans WHEN 'bigint' THEN filled - bigints
    WHEN 'double' THEN filled - doubles ELSE 0 END AS misfits
FROM chosen
