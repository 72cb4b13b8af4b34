-- Per user: messages and distinct correspondents out and in, and mutual correspondents.
WITH m AS (SELECT user_id AS src, receiver_id AS dst FROM message_actions
           WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}'),
pairs AS (SELECT src, dst, count(*) AS n FROM m GROUP BY 1, 2),
o AS (SELECT src AS user_id, sum(n) AS out_messages, count(*) AS out_degree FROM pairs GROUP BY 1),
i AS (SELECT dst AS user_id, sum(n) AS in_messages, count(*) AS in_degree FROM pairs GROUP BY 1),
mu AS (SELECT a.src AS user_id, count(*) AS mutual FROM pairs a JOIN pairs b ON a.src = b.dst AND a.dst = b.src GROUP BY 1)
SELECT coalesce(o.user_id, i.user_id) AS user_id, CAST(coalesce(out_messages, 0) AS BIGINT) AS out_messages,
       CAST(coalesce(in_messages, 0) AS BIGINT) AS in_messages, CAST(coalesce(out_degree, 0) AS BIGINT) AS out_degree,
       CAST(coalesce(in_degree, 0) AS BIGINT) AS in_degree, CAST(coalesce(mutual, 0) AS BIGINT) AS mutual
FROM o FULL OUTER JOIN i ON o.user_id = i.user_id LEFT JOIN mu ON mu.user_id = coalesce(o.user_id, i.user_id)
