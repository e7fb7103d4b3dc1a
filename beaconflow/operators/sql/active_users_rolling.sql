-- Daily, weekly and monthly active users on trailing windows, every day from first to last.
WITH a AS (SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS d FROM tracked_events),
     days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM a)
SELECT days.day,
       count(DISTINCT a.user_id) FILTER (WHERE a.d = days.day) AS dau,
       count(DISTINCT a.user_id) FILTER (WHERE a.d > days.day - 7) AS wau,
       count(DISTINCT a.user_id) AS mau
FROM days LEFT JOIN a ON a.d BETWEEN days.day - 29 AND days.day
GROUP BY days.day
