-- Views and likes per day, user and (gender, age, os) over yesterday.
WITH f AS (SELECT timezone('UTC', time) AS ts, * EXCLUDE (time) FROM feed_actions)
SELECT CAST(ts AS DATE) AS day, user_id, gender, age, os,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
FROM f WHERE ts >= TIMESTAMP '{y_lo}' AND ts < TIMESTAMP '{y_hi}'
GROUP BY 1, 2, 3, 4, 5
