-- The twenty (host, path) pages with most Pageviews.
WITH pages AS (
  SELECT host, path, count(*) AS views, count(DISTINCT user_id) AS users
  FROM tracked_events WHERE event_type = 'Pageview' GROUP BY host, path
)
SELECT CAST(row_number() OVER (ORDER BY views DESC, host ASC NULLS FIRST, path ASC NULLS FIRST) AS INTEGER) AS rank,
       host, path, views, users
FROM pages
QUALIFY rank <= 20
