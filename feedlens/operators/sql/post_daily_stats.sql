-- Per post and day: views, likes, distinct viewers and CTR.
WITH f AS (SELECT timezone('UTC', time) AS ts, * EXCLUDE (time) FROM feed_actions
           WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}'
             AND action IN ('view', 'like'))
SELECT CAST(ts AS DATE) AS day, post_id, CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(DISTINCT user_id) FILTER (WHERE action = 'view') AS BIGINT) AS viewers,
       count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM f GROUP BY 1, 2
