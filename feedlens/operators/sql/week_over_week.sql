-- This ISO week to date against the same weekdays of the previous week, and the difference.
WITH f AS (SELECT timezone('UTC', time) AS ts, * EXCLUDE (time) FROM feed_actions
           WHERE timezone('UTC', time) >= TIMESTAMP '{w15_lo}' AND timezone('UTC', time) < TIMESTAMP '{y_hi}'),
ud0 AS (SELECT CAST(ts AS DATE) AS day, user_id,
               count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
        FROM f GROUP BY 1, 2),
ms AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day, user_id, count(*) AS messages FROM message_actions
       WHERE timezone('UTC', time) >= TIMESTAMP '{w15_lo}' AND timezone('UTC', time) < TIMESTAMP '{y_hi}' GROUP BY 1, 2),
ud AS (SELECT ud0.day, views, likes, round_even(likes / nullif(views, 0), 2) AS ctr,
              round_even(CAST(nullif(views, 0) AS DOUBLE), 2) AS views_per_user,
              round_even(CAST(nullif(likes, 0) AS DOUBLE), 2) AS likes_per_user,
              coalesce(messages, 0) AS messages, CAST(coalesce(messages, 0) AS DOUBLE) AS messages_per_user
       FROM ud0 LEFT JOIN ms ON ud0.day = ms.day AND ud0.user_id = ms.user_id),
b AS (SELECT max(day) AS m, CAST(date_trunc('week', max(day)) AS DATE) AS w FROM ud),
tagged AS (SELECT ud.*, CASE WHEN day BETWEEN b.w AND b.m THEN 'This_week'
                             WHEN day BETWEEN b.w - 7 AND b.m - 7 THEN 'Previous_week' END AS label
           FROM ud, b),
agg AS (SELECT label, CAST(count(*) AS DOUBLE) AS active_user_days, CAST(sum(views) AS DOUBLE) AS views,
               CAST(sum(likes) AS DOUBLE) AS likes, avg(ctr) AS mean_user_ctr, avg(views_per_user) AS mean_views,
               avg(likes_per_user) AS mean_likes, CAST(sum(messages) AS DOUBLE) AS messages,
               avg(messages_per_user) AS mean_messages
        FROM tagged WHERE label IS NOT NULL GROUP BY label),
labels AS (SELECT * FROM (VALUES ('Previous_week', 1), ('This_week', 2)) t(label, ordinal)),
weeks AS (SELECT l.label, l.ordinal, a.* EXCLUDE (label) FROM labels l LEFT JOIN agg a ON a.label = l.label),
p AS (SELECT * FROM weeks WHERE ordinal = 1), t AS (SELECT * FROM weeks WHERE ordinal = 2)
SELECT label, CAST(ordinal AS INTEGER) AS ordinal, active_user_days, views, likes, mean_user_ctr, mean_views, mean_likes,
       messages, mean_messages FROM weeks
UNION ALL
SELECT 'Difference', 3, t.active_user_days - p.active_user_days, t.views - p.views, t.likes - p.likes,
       t.mean_user_ctr - p.mean_user_ctr, t.mean_views - p.mean_views, t.mean_likes - p.mean_likes,
       t.messages - p.messages, t.mean_messages - p.mean_messages
FROM p, t
