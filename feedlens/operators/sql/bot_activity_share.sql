-- Per day, the five users with the most views, their share of views and their night share.
WITH v AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day, hour(timezone('UTC', time)) AS h, user_id FROM feed_actions
           WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}' AND action = 'view'),
u AS (SELECT day, user_id, count(*) AS views, count(*) FILTER (WHERE h < 6) AS night FROM v GROUP BY 1, 2),
t AS (SELECT day, count(*) AS total FROM v GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, user_id) AS rank FROM u)
SELECT r.day, CAST(rank AS INTEGER) AS rank, user_id, CAST(views AS BIGINT) AS views, views / total AS share,
       night / views AS night_share
FROM r JOIN t USING (day) WHERE rank <= 5
