-- Users reaching Pageview -> Added To Cart -> Checkout Started -> Order Completed within 7 days.
WITH s AS (SELECT DISTINCT user_id, event_type, event_time AS t FROM tracked_events
           WHERE event_type IN ('Pageview', 'Added To Cart', 'Checkout Started', 'Order Completed')),
     t1 AS (SELECT user_id, min(t) AS t1 FROM s WHERE event_type = 'Pageview' GROUP BY user_id),
     t2 AS (SELECT t1.user_id, t1.t1, min(s.t) AS t2 FROM t1 JOIN s ON s.user_id = t1.user_id
            AND s.event_type = 'Added To Cart' AND s.t >= t1.t1 AND s.t <= t1.t1 + INTERVAL 7 DAY GROUP BY 1, 2),
     t3 AS (SELECT t2.user_id, t2.t1, min(s.t) AS t3 FROM t2 JOIN s ON s.user_id = t2.user_id
            AND s.event_type = 'Checkout Started' AND s.t >= t2.t2 AND s.t <= t2.t1 + INTERVAL 7 DAY GROUP BY 1, 2),
     t4 AS (SELECT t3.user_id, min(s.t) AS t4 FROM t3 JOIN s ON s.user_id = t3.user_id
            AND s.event_type = 'Order Completed' AND s.t >= t3.t3 AND s.t <= t3.t1 + INTERVAL 7 DAY GROUP BY 1),
     c AS (SELECT 1 AS step, 'Pageview' AS event_type, (SELECT count(*) FROM t1) AS users
           UNION ALL SELECT 2, 'Added To Cart', (SELECT count(*) FROM t2)
           UNION ALL SELECT 3, 'Checkout Started', (SELECT count(*) FROM t3)
           UNION ALL SELECT 4, 'Order Completed', (SELECT count(*) FROM t4))
SELECT CAST(step AS INTEGER) AS step, event_type, users,
       CASE WHEN (SELECT users FROM c WHERE step = 1) > 0 THEN users / (SELECT users FROM c WHERE step = 1) END AS conversion
FROM c
