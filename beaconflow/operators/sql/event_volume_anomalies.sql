-- Each day and event type against the mean and population spread of its previous 7 days.
WITH c AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS d, event_type, count(*) AS n FROM tracked_events GROUP BY 1, 2),
     days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM c),
     types AS (SELECT DISTINCT event_type FROM c),
     g AS (SELECT days.d, types.event_type, coalesce(c.n, 0) AS n
           FROM days CROSS JOIN types
           LEFT JOIN c ON c.d = days.d AND c.event_type IS NOT DISTINCT FROM types.event_type),
     w AS (SELECT d, event_type, n, count(*) OVER win AS k, avg(n) OVER win AS m, stddev_pop(n) OVER win AS sd
           FROM g WINDOW win AS (PARTITION BY event_type ORDER BY d ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT d AS day, event_type, n AS events,
       CASE WHEN k = 7 THEN m END AS baseline_mean,
       CASE WHEN k = 7 THEN sd END AS baseline_std,
       CASE WHEN k = 7 AND sd > 0 THEN (n - m) / sd END AS z,
       coalesce(k = 7 AND sd > 0 AND abs((n - m) / sd) > 3, false) AS anomaly
FROM w
