-- Completed orders per UTC day and currency, counting replayed copies once.
WITH o AS (
  SELECT DISTINCT * EXCLUDE (batch_id) FROM tracked_events WHERE event_type = 'Order Completed'
)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
       upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency,
       count(*) AS orders,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(amount_cents, '[0-9]+') THEN CAST(amount_cents AS HUGEINT) END), 0) AS BIGINT) AS revenue_cents,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(amount_cents, '[0-9]+'), false)) AS bad_amounts
FROM o GROUP BY 1, 2
