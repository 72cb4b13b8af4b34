-- Active, new and returning feed users per day.
WITH ud AS (SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS day, user_id FROM feed_actions
            WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}'),
fd AS (SELECT user_id, min(day) AS first_day FROM ud GROUP BY 1)
SELECT day, CAST(count(*) AS BIGINT) AS active_users, CAST(count(*) FILTER (WHERE day = first_day) AS BIGINT) AS new_users,
       CAST(count(*) FILTER (WHERE day <> first_day) AS BIGINT) AS returning_users
FROM ud JOIN fd USING (user_id) GROUP BY 1
