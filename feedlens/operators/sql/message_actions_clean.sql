-- Distinct message rows with time in [start, end), with their date.
SELECT DISTINCT timezone('UTC', time) AS time, user_id, receiver_id, gender, age, os, country, source,
       CAST(timezone('UTC', time) AS DATE) AS event_date
FROM message_actions
WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}'
