-- The ten most messaged users of each day.
WITH m AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day, user_id, receiver_id FROM message_actions
           WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}'),
p AS (SELECT day, receiver_id, count(*) AS messages, count(DISTINCT user_id) AS senders FROM m GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY messages DESC, receiver_id) AS rank FROM p)
SELECT day, CAST(rank AS INTEGER) AS rank, receiver_id, CAST(messages AS BIGINT) AS messages, CAST(senders AS BIGINT) AS senders
FROM r WHERE rank <= 10
