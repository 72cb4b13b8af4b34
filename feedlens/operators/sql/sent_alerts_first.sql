-- One row per alerted bucket with its first delivery and delivery count.
SELECT product, metric, timezone('UTC', period) AS period,
       arg_min(alert_id, struct_pack(s := sent_at, a := alert_id)) AS first_alert_id,
       timezone('UTC', min(sent_at)) AS first_sent_at, timezone('UTC', max(sent_at)) AS last_sent_at,
       CAST(count(*) AS BIGINT) AS deliveries
FROM sent_alerts GROUP BY 1, 2, 3
