-- Pageviews and users by referring host; (direct) when absent, (other) when not a URL.
SELECT CASE WHEN referrer IS NULL OR referrer = '' THEN '(direct)'
            WHEN regexp_matches(referrer, '^[A-Za-z][A-Za-z0-9+.\-]*://')
              THEN lower(regexp_extract(regexp_replace(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1), '^.*@', ''), '^(\[[^\]]*\]|[^:]*)', 1))
            ELSE '(other)' END AS referrer_host,
       count(*) AS pageviews, count(DISTINCT user_id) AS users
FROM tracked_events WHERE event_type = 'Pageview'
GROUP BY 1
