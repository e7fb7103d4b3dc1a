-- one copy of each row stays, in the first batch that has it
WITH stored AS (
    SELECT 'events' AS table_name, day, batch_id, count(*) AS n FROM tracked_events GROUP BY ALL
    UNION ALL SELECT 'identifies', day, batch_id, count(*) FROM identifies GROUP BY ALL
), distinct_rows AS (
    SELECT 'events' AS table_name, day, batch_id FROM (SELECT * EXCLUDE (batch_id), min(batch_id) AS batch_id FROM tracked_events GROUP BY ALL)
    UNION ALL SELECT 'identifies', day, batch_id FROM (SELECT * EXCLUDE (batch_id), min(batch_id) AS batch_id FROM identifies GROUP BY ALL)
), stay AS (SELECT table_name, day, batch_id, count(*) AS kept FROM distinct_rows GROUP BY ALL)
SELECT table_name, day, batch_id, coalesce(kept, 0) AS kept, n - coalesce(kept, 0) AS removed
FROM stored LEFT JOIN stay USING (table_name, day, batch_id)
