-- Alert counts per series over a grid of window lengths and fence multipliers.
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
  UNION ALL SELECT 'Messages', 'Messages', period, CAST(messages AS DOUBLE) FROM mb),
q3 AS (SELECT product, metric, value,
               CASE WHEN count(value) OVER w = 3 THEN quantile_cont(value, 0.25) OVER w END AS q25,
               CASE WHEN count(value) OVER w = 3 THEN quantile_cont(value, 0.75) OVER w END AS q75
        FROM series WINDOW w AS (PARTITION BY product, metric ORDER BY period ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)),
q5 AS (SELECT product, metric, value,
               CASE WHEN count(value) OVER w = 5 THEN quantile_cont(value, 0.25) OVER w END AS q25,
               CASE WHEN count(value) OVER w = 5 THEN quantile_cont(value, 0.75) OVER w END AS q75
        FROM series WINDOW w AS (PARTITION BY product, metric ORDER BY period ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
q8 AS (SELECT product, metric, value,
               CASE WHEN count(value) OVER w = 8 THEN quantile_cont(value, 0.25) OVER w END AS q25,
               CASE WHEN count(value) OVER w = 8 THEN quantile_cont(value, 0.75) OVER w END AS q75
        FROM series WINDOW w AS (PARTITION BY product, metric ORDER BY period ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)),
q12 AS (SELECT product, metric, value,
               CASE WHEN count(value) OVER w = 12 THEN quantile_cont(value, 0.25) OVER w END AS q25,
               CASE WHEN count(value) OVER w = 12 THEN quantile_cont(value, 0.75) OVER w END AS q75
        FROM series WINDOW w AS (PARTITION BY product, metric ORDER BY period ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)),
allq AS (SELECT 3 AS n, * FROM q3
  UNION ALL SELECT 5 AS n, * FROM q5
  UNION ALL SELECT 8 AS n, * FROM q8
  UNION ALL SELECT 12 AS n, * FROM q12),
mults AS (SELECT * FROM (VALUES (1.5), (2.0), (3.0), (4.0)) t(a))
SELECT product, metric, CAST(n AS INTEGER) AS n, CAST(a AS DOUBLE) AS a,
       CAST(count(*) FILTER (WHERE q25 IS NOT NULL) AS BIGINT) AS buckets,
       CAST(count(*) FILTER (WHERE q25 IS NOT NULL AND (value > q75 + a * (q75 - q25) OR value < q25 - a * (q75 - q25))) AS BIGINT) AS alerts
FROM allq, mults GROUP BY 1, 2, 3, 4
