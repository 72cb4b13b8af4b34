-- Users with more than 10 actions (feed rows and sent messages) within 10 minutes: the first such moment and the highest count.
WITH acts AS (
  SELECT user_id, timezone('UTC', time) AS ts FROM feed_actions UNION ALL SELECT user_id, timezone('UTC', time) FROM message_actions),
counted AS (
  SELECT user_id, ts, count(*) OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN INTERVAL '599.999999 seconds' PRECEDING AND CURRENT ROW) AS n
  FROM acts WHERE ts >= TIMESTAMP '{start}' AND ts < TIMESTAMP '{end}' AND user_id IS NOT NULL)
SELECT user_id, min(ts) AS first_flood, CAST(max(n) AS BIGINT) AS peak_actions FROM counted WHERE n > 10 GROUP BY user_id
