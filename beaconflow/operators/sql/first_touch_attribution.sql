-- Users credited to the campaign source of their first tagged Pageview, and buyers among them.
WITH t AS (
  SELECT *, lower(regexp_replace(utm_source, '^\s+|\s+$', '', 'g')) AS src FROM tracked_events
), u AS (
  SELECT user_id,
         first(src ORDER BY event_time, src) FILTER (WHERE event_type = 'Pageview' AND src IS NOT NULL AND src <> '') AS source,
         coalesce(bool_or(event_type = 'Order Completed'), false) AS buyer
  FROM t GROUP BY user_id
)
SELECT coalesce(source, '(none)') AS source, count(*) AS users, count(*) FILTER (WHERE buyer) AS buyers,
       count(*) FILTER (WHERE buyer) / count(*) AS conversion
FROM u GROUP BY 1
