-- Feed and messenger totals with distinct active users per calendar month.
WITH f AS (SELECT CAST(date_trunc('month', timezone('UTC', time)) AS DATE) AS month, user_id, action FROM feed_actions
           WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}'),
m AS (SELECT CAST(date_trunc('month', timezone('UTC', time)) AS DATE) AS month, user_id FROM message_actions
      WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}'),
fa AS (SELECT month, count(DISTINCT user_id) AS feed_users, count(*) FILTER (WHERE action = 'view') AS views,
              count(*) FILTER (WHERE action = 'like') AS likes FROM f GROUP BY 1),
ma AS (SELECT month, count(*) AS messages, count(DISTINCT user_id) AS senders FROM m GROUP BY 1)
SELECT coalesce(fa.month, ma.month) AS month, CAST(coalesce(feed_users, 0) AS BIGINT) AS feed_users,
       CAST(coalesce(views, 0) AS BIGINT) AS views, CAST(coalesce(likes, 0) AS BIGINT) AS likes,
       CAST(coalesce(messages, 0) AS BIGINT) AS messages, CAST(coalesce(senders, 0) AS BIGINT) AS senders
FROM fa FULL OUTER JOIN ma ON fa.month = ma.month
