-- Monday-to-Sunday weekly feed activity.
WITH f AS (SELECT timezone('UTC', time) AS ts, * EXCLUDE (time) FROM feed_actions
           WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}')
SELECT CAST(date_trunc('week', CAST(ts AS DATE)) AS DATE) AS week_start,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(count(DISTINCT (CAST(ts AS DATE), user_id)) AS BIGINT) AS user_days,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM f GROUP BY 1
