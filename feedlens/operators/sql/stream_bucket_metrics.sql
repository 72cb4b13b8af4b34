-- The six bucket series over [start, end), one row per product, metric and bucket.
WITH f AS (SELECT timezone('UTC', time) AS ts, user_id, action FROM feed_actions
           WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}'),
fb AS (SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS period, count(*) FILTER (WHERE action = 'view') AS views,
              count(*) FILTER (WHERE action = 'like') AS likes, count(DISTINCT user_id) AS active_users
       FROM f GROUP BY 1),
m AS (SELECT timezone('UTC', time) AS ts, user_id FROM message_actions
      WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}'),
mb AS (SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS period, count(DISTINCT user_id) AS active_users,
              count(*) AS messages FROM m GROUP BY 1),
series AS (
  SELECT 'Feednews' AS product, 'views' AS metric, period, CAST(views AS DOUBLE) AS value FROM fb
  UNION ALL SELECT 'Feednews', 'likes', period, CAST(likes AS DOUBLE) FROM fb
  UNION ALL SELECT 'Feednews', 'active_users', period, CAST(active_users AS DOUBLE) FROM fb
  UNION ALL SELECT 'Feednews', 'CTR', period, 100.0 * likes / nullif(views, 0) FROM fb
  UNION ALL SELECT 'Messages', 'Active_users', period, CAST(active_users AS DOUBLE) FROM mb
  UNION ALL SELECT 'Messages', 'Messages', period, CAST(messages AS DOUBLE) FROM mb)
SELECT product, metric, period, value FROM series
