-- The feed alert run per OS segment: segments and metrics whose latest bucket is anomalous.
WITH f AS (SELECT timezone('UTC', time) AS ts, user_id, action, coalesce(os, 'unknown') AS os FROM feed_actions
           WHERE timezone('UTC', time) >= TIMESTAMP '{b_lo}' AND timezone('UTC', time) < TIMESTAMP '{b_hi}'),
fb AS (SELECT os, time_bucket(INTERVAL 15 MINUTE, ts) AS period, count(*) FILTER (WHERE action = 'view') AS views,
              count(*) FILTER (WHERE action = 'like') AS likes, count(DISTINCT user_id) AS active_users
       FROM f GROUP BY 1, 2),
series AS (
  SELECT os, 'views' AS metric, period, CAST(views AS DOUBLE) AS value FROM fb
  UNION ALL SELECT os, 'likes', period, CAST(likes AS DOUBLE) FROM fb
  UNION ALL SELECT os, 'active_users', period, CAST(active_users AS DOUBLE) FROM fb
  UNION ALL SELECT os, 'CTR', period, 100.0 * likes / nullif(views, 0) FROM fb),
q AS (SELECT *, quantile_cont(value, 0.25) OVER w AS q25r, quantile_cont(value, 0.75) OVER w AS q75r,
             count(value) OVER w AS c
      FROM series WINDOW w AS (PARTITION BY os, metric ORDER BY period ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
s AS (SELECT * EXCLUDE (q25r, q75r, c), CASE WHEN c = 5 THEN q25r END AS q25, CASE WHEN c = 5 THEN q75r END AS q75 FROM q),
b AS (SELECT *, q75 - q25 AS iqr, q75 + 3 * (q75 - q25) AS upper_border, q25 - 3 * (q75 - q25) AS lower_border FROM s),
scored AS (SELECT *, coalesce(value > upper_border OR value < lower_border, false) AS is_anomaly,
                  round_even((value / nullif(CASE WHEN value > upper_border THEN upper_border
                                                  WHEN value < lower_border THEN lower_border END, 0) - 1) * 100, 2) AS deviation_pct
           FROM b),
ranked AS (SELECT *, row_number() OVER (PARTITION BY os, metric ORDER BY period DESC) AS pos FROM scored)
SELECT os, metric, period, value, lower_border, upper_border, deviation_pct FROM ranked WHERE pos = 1 AND is_anomaly
