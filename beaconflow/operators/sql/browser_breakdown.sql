-- Events and users by browser family and mobile flag read from the user agent.
SELECT CASE WHEN user_agent IS NULL OR user_agent = '' THEN '(none)'
            WHEN regexp_matches(lower(user_agent), 'bot|crawler|spider|monitor') THEN 'Bot'
            WHEN contains(user_agent, 'Edg/') THEN 'Edge'
            WHEN contains(user_agent, 'OPR/') THEN 'Opera'
            WHEN contains(user_agent, 'Firefox/') THEN 'Firefox'
            WHEN contains(user_agent, 'Chrome/') THEN 'Chrome'
            WHEN contains(user_agent, 'Safari/') THEN 'Safari'
            ELSE 'Other' END AS family,
       coalesce(contains(user_agent, 'Mobile'), false) AS mobile,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM tracked_events
GROUP BY 1, 2
