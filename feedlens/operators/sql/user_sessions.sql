-- Visits: feed actions and sent messages of a user, separated by pauses of more than 30 minutes.
WITH acts AS (
  SELECT user_id, timezone('UTC', time) AS ts, action FROM feed_actions
  WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}'
  UNION ALL SELECT user_id, timezone('UTC', time), '*message' FROM message_actions
  WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}'),
paused AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS begins FROM acts WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM paused)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = '*message') AS messages
FROM numbered GROUP BY user_id, session
