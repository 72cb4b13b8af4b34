-- Daily feed KPIs over [start, end): the final content of the streaming day table.
WITH f AS (SELECT timezone('UTC', time) AS ts, user_id, action FROM feed_actions
           WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}')
SELECT CAST(ts AS DATE) AS day, CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       round_even(count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0), 3) AS ctr
FROM f GROUP BY 1
