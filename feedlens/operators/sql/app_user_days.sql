-- Fifteen days of feed user-days with latest country and source, rounded rates and messages sent.
WITH f AS (SELECT timezone('UTC', time) AS ts, * EXCLUDE (time) FROM feed_actions
           WHERE timezone('UTC', time) >= TIMESTAMP '{w15_lo}' AND timezone('UTC', time) < TIMESTAMP '{y_hi}'),
ud0 AS (SELECT CAST(ts AS DATE) AS day, user_id, arg_max(struct_pack(c := country, s := source),
                   struct_pack(t := ts, c0 := country IS NOT NULL, c := coalesce(country, ''),
                               s0 := source IS NOT NULL, s := coalesce(source, ''))) AS cs,
               count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
        FROM f GROUP BY 1, 2),
ud AS (SELECT day, user_id, cs.c AS country, cs.s AS source, views, likes FROM ud0),
ms AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day, user_id, count(*) AS messages FROM message_actions
       WHERE timezone('UTC', time) >= TIMESTAMP '{w15_lo}' AND timezone('UTC', time) < TIMESTAMP '{y_hi}' GROUP BY 1, 2)
SELECT ud.day, CAST(date_trunc('month', ud.day) AS DATE) AS month, ud.user_id, country, source,
       CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,
       round_even(likes / nullif(views, 0), 2) AS ctr,
       round_even(CAST(nullif(views, 0) AS DOUBLE), 2) AS views_per_user,
       round_even(CAST(nullif(likes, 0) AS DOUBLE), 2) AS likes_per_user,
       CAST(coalesce(messages, 0) AS BIGINT) AS messages, CAST(coalesce(messages, 0) AS DOUBLE) AS messages_per_user
FROM ud LEFT JOIN ms ON ud.day = ms.day AND ud.user_id = ms.user_id
