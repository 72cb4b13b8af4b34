-- Alerts delivered or justified by the complete logs.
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
sent AS (SELECT product, metric, timezone('UTC', period) AS period, count(*) AS deliveries FROM sent_alerts
         WHERE timezone('UTC', period) >= TIMESTAMP '{start}' AND timezone('UTC', period) < TIMESTAMP '{end}' GROUP BY ALL)
SELECT product, metric, period, CASE WHEN is_anomaly AND deliveries > 0 THEN 'confirmed' WHEN is_anomaly THEN 'missed' ELSE 'unfounded' END AS status,
       coalesce(deliveries, 0) AS deliveries, value, CASE WHEN is_anomaly THEN deviation_pct END AS deviation_pct
FROM scored FULL JOIN sent USING (product, metric, period) WHERE is_anomaly OR deliveries > 0
