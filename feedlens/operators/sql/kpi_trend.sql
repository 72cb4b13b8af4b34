-- Daily feed KPIs over the last seven full days with rows.
WITH f AS (SELECT timezone('UTC', time) AS ts, user_id, action FROM feed_actions)
SELECT CAST(ts AS DATE) AS day, CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       round_even(count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0), 3) AS ctr
FROM f WHERE ts >= TIMESTAMP '{w7_lo}' AND ts < TIMESTAMP '{y_hi}'
GROUP BY 1
