-- From the first view to the first like and the first message after it, within seven days.
WITH f AS (SELECT user_id, action, source, timezone('UTC', time) AS ts FROM feed_actions
           WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}'),
entries AS (SELECT DISTINCT ON (user_id) user_id, ts AS entry, source FROM f WHERE action = 'view' ORDER BY user_id, ts, source ASC NULLS LAST),
likes AS (SELECT user_id, entry, min(ts) AS liked_at FROM f JOIN entries USING (user_id)
          WHERE action = 'like' AND ts > entry AND ts < entry + INTERVAL 7 DAY GROUP BY ALL),
writers AS (SELECT DISTINCT l.user_id FROM message_actions m JOIN likes l USING (user_id)
            WHERE timezone('UTC', time) > liked_at AND timezone('UTC', time) < entry + INTERVAL 7 DAY AND timezone('UTC', time) < TIMESTAMP '{end}')
SELECT CAST(e.entry AS DATE) AS day, source, count(*) AS entered, count(liked_at) AS liked, count(w.user_id) AS wrote,
       median((epoch_us(liked_at) - epoch_us(e.entry)) / 3600000000.0) AS median_hours_to_like
FROM entries e LEFT JOIN likes USING (user_id) LEFT JOIN writers w USING (user_id) GROUP BY ALL
