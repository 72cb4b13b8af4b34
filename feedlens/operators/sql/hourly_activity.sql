-- Feed and messenger activity per UTC day and hour.
WITH f AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day, hour(timezone('UTC', time)) AS hour, user_id, action
           FROM feed_actions WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}'),
m AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day, hour(timezone('UTC', time)) AS hour, user_id
      FROM message_actions WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}'),
fa AS (SELECT day, hour, count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
              count(DISTINCT user_id) AS feed_users FROM f GROUP BY 1, 2),
ma AS (SELECT day, hour, count(*) AS messages, count(DISTINCT user_id) AS senders FROM m GROUP BY 1, 2)
SELECT coalesce(fa.day, ma.day) AS day, CAST(coalesce(fa.hour, ma.hour) AS INTEGER) AS hour,
       CAST(coalesce(views, 0) AS BIGINT) AS views, CAST(coalesce(likes, 0) AS BIGINT) AS likes,
       CAST(coalesce(feed_users, 0) AS BIGINT) AS feed_users, CAST(coalesce(messages, 0) AS BIGINT) AS messages,
       CAST(coalesce(senders, 0) AS BIGINT) AS senders
FROM fa FULL OUTER JOIN ma ON fa.day = ma.day AND fa.hour = ma.hour
