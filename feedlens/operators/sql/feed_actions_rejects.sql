-- Feed rows the clean table leaves out: bad_time, then bad_action, then one 'repeat' per surplus copy.
WITH f AS (SELECT timezone('UTC', time) AS time, * EXCLUDE (time) FROM feed_actions),
tagged AS (SELECT *, CASE WHEN time IS NULL OR NOT (time >= TIMESTAMP '{start}' AND time < TIMESTAMP '{end}') THEN 'bad_time'
                          WHEN action IS NULL OR action NOT IN ('view', 'like') THEN 'bad_action' END AS reason FROM f),
good AS (SELECT *, row_number() OVER (PARTITION BY time, user_id, post_id, action, gender, age, os, country, source) AS k
         FROM tagged WHERE reason IS NULL)
SELECT * FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT time, user_id, post_id, action, gender, age, os, country, source, 'repeat' FROM good WHERE k > 1
