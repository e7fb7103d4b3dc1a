-- Users of each first-active-day cohort active again n days later, for every n to the last day.
WITH a AS (SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS d FROM tracked_events),
     f AS (SELECT user_id, min(d) AS c FROM a GROUP BY user_id),
     sizes AS (SELECT c, count(*) AS n FROM f GROUP BY c),
     grid AS (SELECT c, n, unnest(range(0, (SELECT max(d) FROM a) - c + 1)) AS k FROM sizes),
     ret AS (SELECT f.c, a.d - f.c AS k, count(*) AS r FROM a JOIN f USING (user_id) GROUP BY 1, 2)
SELECT grid.c AS cohort_day, CAST(grid.k AS INTEGER) AS day_number, grid.n AS cohort_size,
       coalesce(ret.r, 0) AS retained_users, coalesce(ret.r, 0) / grid.n AS retention
FROM grid LEFT JOIN ret ON ret.c = grid.c AND ret.k = grid.k
