-- Per alerted bucket: minutes from the bucket's close to the first delivery, deliveries, and on-time flag.
WITH a AS (SELECT product, metric, timezone('UTC', period) AS period, timezone('UTC', sent_at) AS sent_at, alert_id
           FROM sent_alerts),
f AS (SELECT product, metric, period, min(sent_at) AS first_sent_at, count(*) AS deliveries FROM a GROUP BY 1, 2, 3)
SELECT product, metric, period, first_sent_at,
       (epoch_us(first_sent_at) - epoch_us(period + INTERVAL 15 MINUTE)) / 60000000.0 AS latency_minutes,
       CAST(deliveries AS BIGINT) AS deliveries,
       (epoch_us(first_sent_at) - epoch_us(period + INTERVAL 15 MINUTE)) / 60000000.0 <= 15.0 AS on_time
FROM f
