-- Periods in which a user's rows in both logs state the same profile.
WITH logs AS (SELECT user_id, timezone('UTC', time) AS ts, gender, age, os, country, source FROM feed_actions
              UNION ALL SELECT user_id, timezone('UTC', time), gender, age, os, country, source FROM message_actions),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, ts ORDER BY gender DESC NULLS LAST, age DESC NULLS LAST, os DESC NULLS LAST,
                                        country DESC NULLS LAST, source DESC NULLS LAST) AS r
           FROM logs WHERE ts >= TIMESTAMP '{start}' AND ts < TIMESTAMP '{end}'),
stated AS (SELECT user_id, ts, gender, age, os, country, source, lag(ts) OVER w AS before,
                  (gender, age, os, country, source) IS NOT DISTINCT FROM (lag(gender) OVER w, lag(age) OVER w, lag(os) OVER w, lag(country) OVER w, lag(source) OVER w) AS same
           FROM ranked WHERE r = 1 WINDOW w AS (PARTITION BY user_id ORDER BY ts))
SELECT user_id, ts AS valid_from, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS valid_to, gender, age, os, country, source
FROM stated WHERE before IS NULL OR NOT same
