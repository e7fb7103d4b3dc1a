-- Per UTC day, how far client clocks lag (positive) or lead the server clock.
WITH s AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
         (epoch_us(server_event_time) - epoch_us(client_event_time)) / 1e6 AS skew
  FROM tracked_events
)
SELECT day, count(*) AS events, avg(skew) AS mean_skew, min(skew) AS min_skew, max(skew) AS max_skew,
       count(*) FILTER (WHERE skew > 3600) AS queued, count(*) FILTER (WHERE skew < -60) AS ahead
FROM s GROUP BY day
