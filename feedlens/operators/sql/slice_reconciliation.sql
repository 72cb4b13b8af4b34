-- Slice rows of [first_day, last_day] where the stored table and the logs disagree.
WITH logs AS (
WITH f AS (SELECT timezone('UTC', time) AS ts, * EXCLUDE (time) FROM feed_actions
           WHERE timezone('UTC', time) >= TIMESTAMP '{first_day} 00:00:00' AND timezone('UTC', time) < TIMESTAMP '{last_day_next} 00:00:00'),
m AS (SELECT timezone('UTC', time) AS ts, * EXCLUDE (time) FROM message_actions
      WHERE timezone('UTC', time) >= TIMESTAMP '{first_day} 00:00:00' AND timezone('UTC', time) < TIMESTAMP '{last_day_next} 00:00:00'),
prof AS (SELECT d, user_id, p.gender, p.age, p.os FROM (
           SELECT CAST(ts AS DATE) AS d, user_id, arg_max(struct_pack(gender := gender, age := age, os := os),
                   struct_pack(t := ts, g0 := gender IS NOT NULL, g := coalesce(gender, 0), a0 := age IS NOT NULL,
                               a := coalesce(age, 0), o0 := os IS NOT NULL, o := coalesce(os, ''))) AS p
           FROM (SELECT user_id, ts, gender, age, os FROM f UNION ALL SELECT user_id, ts, gender, age, os FROM m)
           GROUP BY 1, 2)),
credits AS (
  SELECT 'gender' AS dimension, coalesce(CAST(gender AS VARCHAR), 'unknown') AS dimension_value, * FROM (
    SELECT CAST(ts AS DATE) AS ev, gender, NULL AS age, NULL AS os, 1 AS kind, action, NULL::BIGINT AS s, NULL::BIGINT AS r FROM f
    UNION ALL SELECT CAST(ts AS DATE), gender, NULL, NULL, 2, NULL, user_id, receiver_id FROM m
    UNION ALL SELECT CAST(m.ts AS DATE), p.gender, NULL, NULL, 3, NULL, m.user_id, m.receiver_id FROM m LEFT JOIN prof p ON p.user_id = m.receiver_id AND p.d = CAST(m.ts AS DATE))
  UNION ALL
  SELECT 'age', coalesce(CAST(age AS VARCHAR), 'unknown'), * FROM (
    SELECT CAST(ts AS DATE) AS ev, NULL AS gender, age, NULL AS os, 1 AS kind, action, NULL::BIGINT AS s, NULL::BIGINT AS r FROM f
    UNION ALL SELECT CAST(ts AS DATE), NULL, age, NULL, 2, NULL, user_id, receiver_id FROM m
    UNION ALL SELECT CAST(m.ts AS DATE), NULL, p.age, NULL, 3, NULL, m.user_id, m.receiver_id FROM m LEFT JOIN prof p ON p.user_id = m.receiver_id AND p.d = CAST(m.ts AS DATE))
  UNION ALL
  SELECT 'os', coalesce(os, 'unknown'), * FROM (
    SELECT CAST(ts AS DATE) AS ev, NULL AS gender, NULL AS age, os, 1 AS kind, action, NULL::BIGINT AS s, NULL::BIGINT AS r FROM f
    UNION ALL SELECT CAST(ts AS DATE), NULL, NULL, os, 2, NULL, user_id, receiver_id FROM m
    UNION ALL SELECT CAST(m.ts AS DATE), NULL, NULL, p.os, 3, NULL, m.user_id, m.receiver_id FROM m LEFT JOIN prof p ON p.user_id = m.receiver_id AND p.d = CAST(m.ts AS DATE)))
SELECT ev AS event_date, dimension, dimension_value,
       CAST(count(*) FILTER (WHERE kind = 1 AND action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE kind = 1 AND action = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE kind = 3) AS BIGINT) AS messages_received,
       CAST(count(*) FILTER (WHERE kind = 2) AS BIGINT) AS messages_sent,
       CAST(count(DISTINCT CASE WHEN kind = 3 THEN (s, r) END) AS BIGINT) AS users_received,
       CAST(count(DISTINCT CASE WHEN kind = 2 THEN (s, r) END) AS BIGINT) AS users_sent
FROM credits GROUP BY 1, 2, 3
),
stored AS (SELECT DISTINCT * FROM slice_history WHERE event_date BETWEEN DATE '{first_day}' AND DATE '{last_day}'),
t AS (SELECT event_date, dimension, dimension_value, count(*) AS versions,
       max(views) AS table_views,
       max(likes) AS table_likes,
       max(messages_received) AS table_messages_received,
       max(messages_sent) AS table_messages_sent,
       max(users_received) AS table_users_received,
       max(users_sent) AS table_users_sent
      FROM stored GROUP BY 1, 2, 3),
j AS (SELECT coalesce(t.event_date, l.event_date) AS event_date, coalesce(t.dimension, l.dimension) AS dimension,
             coalesce(t.dimension_value, l.dimension_value) AS dimension_value,
             CASE WHEN t.versions IS NULL THEN 'missing_in_table'
                  WHEN l.views IS NULL THEN 'missing_in_logs'
                  WHEN t.versions > 1 THEN 'conflict'
                  WHEN t.table_views IS DISTINCT FROM l.views OR t.table_likes IS DISTINCT FROM l.likes OR t.table_messages_received IS DISTINCT FROM l.messages_received OR t.table_messages_sent IS DISTINCT FROM l.messages_sent OR t.table_users_received IS DISTINCT FROM l.users_received OR t.table_users_sent IS DISTINCT FROM l.users_sent THEN 'differs' END AS status,
             t.table_views, l.views AS logs_views, t.table_likes, l.likes AS logs_likes, t.table_messages_received, l.messages_received AS logs_messages_received, t.table_messages_sent, l.messages_sent AS logs_messages_sent, t.table_users_received, l.users_received AS logs_users_received, t.table_users_sent, l.users_sent AS logs_users_sent
      FROM t FULL OUTER JOIN logs l ON t.event_date = l.event_date AND t.dimension = l.dimension
                                    AND t.dimension_value = l.dimension_value)
SELECT * FROM j WHERE status IS NOT NULL
