-- Per buyer, seconds from the first Pageview to the first completed order at or after it.
WITH v AS (SELECT user_id, min(event_time) AS t1 FROM tracked_events WHERE event_type = 'Pageview' GROUP BY user_id),
     o AS (SELECT e.user_id, v.t1, min(e.event_time) AS t2
           FROM tracked_events e JOIN v USING (user_id)
           WHERE e.event_type = 'Order Completed' AND e.event_time >= v.t1
           GROUP BY e.user_id, v.t1)
SELECT user_id, t1 AS first_pageview_time, t2 AS first_order_time,
       (epoch_us(t2) - epoch_us(t1)) / 1e6 AS seconds_to_convert
FROM o
