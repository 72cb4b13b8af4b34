-- Message rows the clean table leaves out: bad_time, then one 'repeat' per surplus copy.
WITH m AS (SELECT timezone('UTC', time) AS time, * EXCLUDE (time) FROM message_actions),
tagged AS (SELECT *, CASE WHEN time IS NULL OR NOT (time >= TIMESTAMP '{start}' AND time < TIMESTAMP '{end}') THEN 'bad_time' END AS reason FROM m),
good AS (SELECT *, row_number() OVER (PARTITION BY time, user_id, receiver_id, gender, age, os, country, source) AS k
         FROM tagged WHERE reason IS NULL)
SELECT * FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT time, user_id, receiver_id, gender, age, os, country, source, 'repeat' FROM good WHERE k > 1
