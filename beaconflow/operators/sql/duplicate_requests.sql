-- Request ids landed more than once, and whether all copies are identical.
WITH v AS (SELECT request_id, received_at, http_method, route, source_ip, origin, body, count(*) AS n
           FROM requests GROUP BY ALL)
SELECT request_id, sum(n) AS copies, count(*) = 1 AS identical
FROM v GROUP BY request_id HAVING sum(n) > 1
