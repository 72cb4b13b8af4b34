-- The day's slice rows as loaded by the daily slice job.
-- attributes, received messages the receiver's latest profile of the day.
WITH f AS (SELECT timezone('UTC', time) AS ts, * EXCLUDE (time) FROM feed_actions
           WHERE timezone('UTC', time) >= TIMESTAMP '{y_lo}' AND timezone('UTC', time) < TIMESTAMP '{y_hi}'),
m AS (SELECT timezone('UTC', time) AS ts, * EXCLUDE (time) FROM message_actions
      WHERE timezone('UTC', time) >= TIMESTAMP '{y_lo}' AND timezone('UTC', time) < TIMESTAMP '{y_hi}'),
prof AS (SELECT user_id, p.gender, p.age, p.os FROM (
           SELECT user_id, arg_max(struct_pack(gender := gender, age := age, os := os),
                   struct_pack(t := ts, g0 := gender IS NOT NULL, g := coalesce(gender, 0), a0 := age IS NOT NULL,
                               a := coalesce(age, 0), o0 := os IS NOT NULL, o := coalesce(os, ''))) AS p
           FROM (SELECT user_id, ts, gender, age, os FROM f UNION ALL SELECT user_id, ts, gender, age, os FROM m)
           GROUP BY user_id)),
credits AS (
  SELECT 'gender' AS dimension, coalesce(CAST(gender AS VARCHAR), 'unknown') AS dimension_value, * FROM (
    SELECT gender, NULL AS age, NULL AS os, 1 AS kind, action, NULL::BIGINT AS s, NULL::BIGINT AS r FROM f
    UNION ALL SELECT gender, NULL, NULL, 2, NULL, user_id, receiver_id FROM m
    UNION ALL SELECT p.gender, NULL, NULL, 3, NULL, m.user_id, m.receiver_id FROM m LEFT JOIN prof p ON p.user_id = m.receiver_id)
  UNION ALL
  SELECT 'age', coalesce(CAST(age AS VARCHAR), 'unknown'), * FROM (
    SELECT NULL AS gender, age, NULL AS os, 1 AS kind, action, NULL::BIGINT AS s, NULL::BIGINT AS r FROM f
    UNION ALL SELECT NULL, age, NULL, 2, NULL, user_id, receiver_id FROM m
    UNION ALL SELECT NULL, p.age, NULL, 3, NULL, m.user_id, m.receiver_id FROM m LEFT JOIN prof p ON p.user_id = m.receiver_id)
  UNION ALL
  SELECT 'os', coalesce(os, 'unknown'), * FROM (
    SELECT NULL AS gender, NULL AS age, os, 1 AS kind, action, NULL::BIGINT AS s, NULL::BIGINT AS r FROM f
    UNION ALL SELECT NULL, NULL, os, 2, NULL, user_id, receiver_id FROM m
    UNION ALL SELECT NULL, NULL, p.os, 3, NULL, m.user_id, m.receiver_id FROM m LEFT JOIN prof p ON p.user_id = m.receiver_id))
SELECT DATE '{y_day}' AS event_date, dimension, dimension_value,
       CAST(count(*) FILTER (WHERE kind = 1 AND action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE kind = 1 AND action = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE kind = 3) AS BIGINT) AS messages_received,
       CAST(count(*) FILTER (WHERE kind = 2) AS BIGINT) AS messages_sent,
       CAST(count(DISTINCT CASE WHEN kind = 3 THEN (s, r) END) AS BIGINT) AS users_received,
       CAST(count(DISTINCT CASE WHEN kind = 2 THEN (s, r) END) AS BIGINT) AS users_sent
FROM credits GROUP BY 1, 2, 3
