-- Distinct feed rows with time in [start, end) and action exactly 'view' or 'like', with their date.
SELECT DISTINCT timezone('UTC', time) AS time, user_id, post_id, action, gender, age, os, country, source,
       CAST(timezone('UTC', time) AS DATE) AS event_date
FROM feed_actions
WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}' AND action IN ('view', 'like')
