-- Per UTC day of the first cart add, cart sessions and those without an order.
WITH s AS (
  SELECT session_id,
         min(event_time) FILTER (WHERE event_type = 'Added To Cart') AS first_cart,
         bool_or(event_type = 'Order Completed') AS ordered
  FROM tracked_events
  WHERE session_id IS NOT NULL AND event_type IN ('Added To Cart', 'Order Completed')
  GROUP BY session_id
)
SELECT CAST(timezone('UTC', first_cart) AS DATE) AS day, count(*) AS cart_sessions,
       count(*) FILTER (WHERE NOT ordered) AS abandoned_sessions,
       count(*) FILTER (WHERE NOT ordered) / count(*) AS abandonment_rate
FROM s WHERE first_cart IS NOT NULL
GROUP BY 1
