-- Messages and distinct correspondents sent and received per day and user.
WITH m AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day, user_id, receiver_id FROM message_actions
           WHERE timezone('UTC', time) >= TIMESTAMP '{y_lo}' AND timezone('UTC', time) < TIMESTAMP '{y_hi}'),
s AS (SELECT day, user_id, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent FROM m GROUP BY 1, 2),
r AS (SELECT day, receiver_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
      FROM m GROUP BY 1, 2)
SELECT coalesce(s.day, r.day) AS day, coalesce(s.user_id, r.user_id) AS user_id,
       CAST(coalesce(messages_sent, 0) AS BIGINT) AS messages_sent, CAST(coalesce(users_sent, 0) AS BIGINT) AS users_sent,
       CAST(coalesce(messages_received, 0) AS BIGINT) AS messages_received,
       CAST(coalesce(users_received, 0) AS BIGINT) AS users_received
FROM s FULL OUTER JOIN r ON s.day = r.day AND s.user_id = r.user_id
