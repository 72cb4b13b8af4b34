-- Weekly active feed users and how they came and went.
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', time)) AS DATE) AS week FROM feed_actions
                WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}'),
weeks AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week_start FROM active),
firsts AS (SELECT user_id, min(week) AS first FROM active GROUP BY 1),
here AS (SELECT a.week, count(*) AS active_users, count(*) FILTER (WHERE f.first = a.week) AS new_users, count(p.user_id) AS retained_users,
                count(*) FILTER (WHERE f.first < a.week AND p.user_id IS NULL) AS returned_users
         FROM active a JOIN firsts f USING (user_id) LEFT JOIN active p ON p.user_id = a.user_id AND p.week = a.week - 7 GROUP BY 1),
gone AS (SELECT p.week + 7 AS week, count(*) AS lost_users FROM active p LEFT JOIN active a ON a.user_id = p.user_id AND a.week = p.week + 7
         WHERE a.user_id IS NULL GROUP BY 1)
SELECT week_start, coalesce(active_users, 0) AS active_users, coalesce(new_users, 0) AS new_users, coalesce(retained_users, 0) AS retained_users,
       coalesce(returned_users, 0) AS returned_users, coalesce(lost_users, 0) AS lost_users
FROM weeks LEFT JOIN here ON here.week = week_start LEFT JOIN gone ON gone.week = week_start
