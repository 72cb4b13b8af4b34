-- Feed retention of first-day cohorts for k = 0..14 days.
WITH ud AS (SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS day, user_id FROM feed_actions
            WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}'),
fd AS (SELECT user_id, min(day) AS cohort_day FROM ud GROUP BY 1),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM fd GROUP BY 1),
ks AS (SELECT range AS k FROM range(0, 15)),
act AS (SELECT cohort_day, datediff('day', cohort_day, day) AS k, count(*) AS retained
        FROM ud JOIN fd USING (user_id) GROUP BY 1, 2)
SELECT s.cohort_day, CAST(ks.k AS INTEGER) AS k, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(a.retained, 0) AS BIGINT) AS retained, coalesce(a.retained, 0) / s.cohort_size AS retention
FROM sizes s CROSS JOIN ks LEFT JOIN act a ON a.cohort_day = s.cohort_day AND a.k = ks.k
WHERE s.cohort_day + CAST(ks.k AS INTEGER) < DATE '{end_day}'
