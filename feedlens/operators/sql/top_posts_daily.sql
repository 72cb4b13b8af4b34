-- The ten most viewed posts of each day.
WITH f AS (SELECT timezone('UTC', time) AS ts, * EXCLUDE (time) FROM feed_actions
           WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}'),
p AS (SELECT CAST(ts AS DATE) AS day, post_id, count(*) FILTER (WHERE action = 'view') AS views,
             count(*) FILTER (WHERE action = 'like') AS likes FROM f GROUP BY 1, 2 HAVING views > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, post_id) AS rank FROM p)
SELECT day, CAST(rank AS INTEGER) AS rank, post_id, CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes
FROM r WHERE rank <= 10
