-- Messenger metrics per closed 15-minute bucket since yesterday's midnight.
WITH m AS (SELECT timezone('UTC', time) AS ts, * EXCLUDE (time) FROM message_actions
           WHERE timezone('UTC', time) >= TIMESTAMP '{b_lo}' AND timezone('UTC', time) < TIMESTAMP '{b_hi}')
SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS period, strftime(time_bucket(INTERVAL 15 MINUTE, ts), '%H:%M') AS hm,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users, CAST(count(*) AS BIGINT) AS messages
FROM m GROUP BY 1, 2
