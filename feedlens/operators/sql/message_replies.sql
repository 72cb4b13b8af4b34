-- Messages to others and their earliest answers within seven days, by day of sending.
WITH m AS (SELECT user_id, receiver_id, timezone('UTC', time) AS ts FROM message_actions WHERE user_id != receiver_id
           AND timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}'),
sent AS (SELECT *, row_number() OVER () AS id FROM m),
waits AS (SELECT s.id, s.ts, min(epoch_us(r.ts) - epoch_us(s.ts)) / 60000000.0 AS minutes
          FROM sent s LEFT JOIN m r ON r.user_id = s.receiver_id AND r.receiver_id = s.user_id AND r.ts > s.ts AND r.ts <= s.ts + INTERVAL 7 DAY GROUP BY ALL)
SELECT CAST(ts AS DATE) AS day, count(*) AS messages, count(minutes) AS answered, count(minutes) / count(*) AS reply_rate, median(minutes) AS median_reply_minutes
FROM waits GROUP BY 1
