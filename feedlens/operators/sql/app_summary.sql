-- The latest day's app summary over the fifteen-day feed user-days.
WITH f AS (SELECT timezone('UTC', time) AS ts, * EXCLUDE (time) FROM feed_actions
           WHERE timezone('UTC', time) >= TIMESTAMP '{w15_lo}' AND timezone('UTC', time) < TIMESTAMP '{y_hi}'),
ud0 AS (SELECT CAST(ts AS DATE) AS day, user_id, arg_max(struct_pack(c := country, s := source),
                   struct_pack(t := ts, c0 := country IS NOT NULL, c := coalesce(country, ''),
                               s0 := source IS NOT NULL, s := coalesce(source, ''))) AS cs,
               count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
        FROM f GROUP BY 1, 2),
ms AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day, user_id, count(*) AS messages FROM message_actions
       WHERE timezone('UTC', time) >= TIMESTAMP '{w15_lo}' AND timezone('UTC', time) < TIMESTAMP '{y_hi}' GROUP BY 1, 2),
ud AS (SELECT ud0.day, ud0.user_id, cs.c AS country, cs.s AS source, views, likes,
              round_even(likes / nullif(views, 0), 2) AS ctr,
              round_even(CAST(nullif(views, 0) AS DOUBLE), 2) AS views_per_user,
              round_even(CAST(nullif(likes, 0) AS DOUBLE), 2) AS likes_per_user,
              coalesce(messages, 0) AS messages, CAST(coalesce(messages, 0) AS DOUBLE) AS messages_per_user
       FROM ud0 LEFT JOIN ms ON ud0.day = ms.day AND ud0.user_id = ms.user_id),
latest AS (SELECT * FROM ud WHERE day = (SELECT max(day) FROM ud))
SELECT day, CAST(count(*) AS BIGINT) AS dau, CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       avg(ctr) AS mean_user_ctr, avg(views_per_user) AS mean_views, avg(likes_per_user) AS mean_likes,
       CAST(sum(messages) AS BIGINT) AS messages, avg(messages_per_user) AS mean_messages,
       round_even(count(*) FILTER (WHERE country = 'Russia') / count(*), 4) AS share_russia,
       round_even(count(*) FILTER (WHERE source = 'ads') / count(*), 4) AS share_ads,
       round_even(count(*) FILTER (WHERE source = 'organic') / count(*), 4) AS share_organic,
       round_even(count(*) FILTER (WHERE messages > 0) / count(*), 4) AS share_messaging,
       round_even(count(*) FILTER (WHERE messages = 0) / count(*), 4) AS share_read_only
FROM latest GROUP BY day
