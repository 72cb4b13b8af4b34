-- Daily audience composition of feed users over [first_day, last_day].
WITH f AS (SELECT timezone('UTC', time) AS ts, * EXCLUDE (time) FROM feed_actions
           WHERE timezone('UTC', time) >= TIMESTAMP '{first_day} 00:00:00' AND timezone('UTC', time) < TIMESTAMP '{last_day_next} 00:00:00'),
u AS (SELECT CAST(ts AS DATE) AS day, user_id, arg_max(struct_pack(c := country, s := source),
                   struct_pack(t := ts, c0 := country IS NOT NULL, c := coalesce(country, ''),
                               s0 := source IS NOT NULL, s := coalesce(source, ''))) AS cs FROM f GROUP BY 1, 2),
s AS (SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS day, user_id FROM message_actions
      WHERE timezone('UTC', time) >= TIMESTAMP '{first_day} 00:00:00' AND timezone('UTC', time) < TIMESTAMP '{last_day_next} 00:00:00')
SELECT u.day, CAST(count(*) AS BIGINT) AS users,
       count(*) FILTER (WHERE cs.c = 'Russia') / count(*) AS share_russia,
       count(*) FILTER (WHERE cs.s = 'ads') / count(*) AS share_ads,
       count(*) FILTER (WHERE cs.s = 'organic') / count(*) AS share_organic,
       count(s.user_id) / count(*) AS share_messaging,
       1.0 - count(s.user_id) / count(*) AS share_read_only
FROM u LEFT JOIN s ON u.day = s.day AND u.user_id = s.user_id GROUP BY u.day
