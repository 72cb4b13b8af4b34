-- Feed metrics per closed 15-minute bucket since yesterday's midnight.
WITH f AS (SELECT timezone('UTC', time) AS ts, * EXCLUDE (time) FROM feed_actions
           WHERE timezone('UTC', time) >= TIMESTAMP '{b_lo}' AND timezone('UTC', time) < TIMESTAMP '{b_hi}')
SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS period, strftime(time_bucket(INTERVAL 15 MINUTE, ts), '%H:%M') AS hm,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       100.0 * count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr_pct
FROM f GROUP BY 1, 2
