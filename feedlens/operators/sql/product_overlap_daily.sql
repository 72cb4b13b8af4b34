-- Per day: users only in the feed, only sending messages, or both.
WITH f AS (SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS day, user_id FROM feed_actions
           WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}'),
m AS (SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS day, user_id FROM message_actions
      WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}')
SELECT coalesce(f.day, m.day) AS day,
       CAST(count(*) FILTER (WHERE m.user_id IS NULL) AS BIGINT) AS feed_only,
       CAST(count(*) FILTER (WHERE f.user_id IS NULL) AS BIGINT) AS messenger_only,
       CAST(count(*) FILTER (WHERE f.user_id IS NOT NULL AND m.user_id IS NOT NULL) AS BIGINT) AS both
FROM f FULL OUTER JOIN m ON f.day = m.day AND f.user_id = m.user_id GROUP BY 1
