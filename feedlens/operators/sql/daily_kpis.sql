-- Yesterday's feed KPIs: distinct users, views, likes, CTR (3 places, ties to even).
WITH f AS (SELECT timezone('UTC', time) AS ts, user_id, action FROM feed_actions),
day AS (SELECT count(DISTINCT user_id) AS dau,
               count(*) FILTER (WHERE action = 'view') AS views,
               count(*) FILTER (WHERE action = 'like') AS likes
        FROM f WHERE ts >= TIMESTAMP '{y_lo}' AND ts < TIMESTAMP '{y_hi}')
SELECT DATE '{y_day}' AS day, CAST(dau AS BIGINT) AS dau, CAST(views AS BIGINT) AS views,
       CAST(likes AS BIGINT) AS likes, round_even(likes / nullif(views, 0), 3) AS ctr
FROM day
