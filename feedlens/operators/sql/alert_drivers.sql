-- Each alert's metric by attribute value, in its bucket and on average in the five before.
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
q AS (SELECT *, quantile_cont(value, 0.25) OVER w AS q25r, quantile_cont(value, 0.75) OVER w AS q75r,
             count(value) OVER w AS c
      FROM series WINDOW w AS (PARTITION BY product, metric ORDER BY period ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
s AS (SELECT * EXCLUDE (q25r, q75r, c), CASE WHEN c = 5 THEN q25r END AS q25, CASE WHEN c = 5 THEN q75r END AS q75 FROM q),
b AS (SELECT *, q75 - q25 AS iqr, q75 + 3 * (q75 - q25) AS upper_border, q25 - 3 * (q75 - q25) AS lower_border FROM s),
scored AS (SELECT *, coalesce(value > upper_border OR value < lower_border, false) AS is_anomaly,
                  round_even((value / nullif(CASE WHEN value > upper_border THEN upper_border
                                                  WHEN value < lower_border THEN lower_border END, 0) - 1) * 100, 2) AS deviation_pct
           FROM b),
placed AS (SELECT *, row_number() OVER (PARTITION BY product, metric ORDER BY period) AS at FROM scored),
watched AS (SELECT a.product, a.metric, a.period, b.period AS bucket FROM placed a JOIN placed b
            ON a.product = b.product AND a.metric = b.metric AND b.at BETWEEN a.at - 5 AND a.at WHERE a.is_anomaly),
logs AS (SELECT 'Feednews' AS product, time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS bucket, user_id, action, gender, age, os, country, source FROM feed_actions
         UNION ALL SELECT 'Messages', time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)), user_id, NULL, gender, age, os, country, source FROM message_actions),
near AS (SELECT * FROM logs SEMI JOIN watched USING (product, bucket)),
split AS (SELECT product, bucket, user_id, action, 'gender' AS dimension, CAST(gender AS VARCHAR) AS dv FROM near
          UNION ALL SELECT product, bucket, user_id, action, 'age', CAST(age AS VARCHAR) FROM near
          UNION ALL SELECT product, bucket, user_id, action, 'os', os FROM near UNION ALL SELECT product, bucket, user_id, action, 'country', country FROM near
          UNION ALL SELECT product, bucket, user_id, action, 'source', source FROM near),
per AS (SELECT product, bucket, dimension, coalesce(dv, 'unknown') AS dimension_value, count(*) FILTER (WHERE action = 'view') AS views,
               count(*) FILTER (WHERE action = 'like') AS likes, count(DISTINCT user_id) AS users, count(*) AS n FROM split GROUP BY ALL),
found AS (SELECT DISTINCT w.product, w.metric, w.period, dimension, dimension_value FROM watched w JOIN per USING (product, bucket)),
filled AS (SELECT f.*, w.bucket = f.period AS here,
                  CASE f.metric WHEN 'CTR' THEN 100.0 * likes / nullif(views, 0) WHEN 'views' THEN coalesce(views, 0) WHEN 'likes' THEN coalesce(likes, 0)
                                WHEN 'Messages' THEN coalesce(n, 0) ELSE coalesce(users, 0) END AS v
           FROM found f JOIN watched w USING (product, metric, period)
           LEFT JOIN per p ON p.product = f.product AND p.bucket = w.bucket AND p.dimension = f.dimension AND p.dimension_value = f.dimension_value)
SELECT product, metric, period, dimension, dimension_value, CAST(max(v) FILTER (WHERE here) AS DOUBLE) AS value, avg(v) FILTER (WHERE NOT here) AS baseline,
       max(v) FILTER (WHERE here) - avg(v) FILTER (WHERE NOT here) AS change
FROM filled GROUP BY ALL
