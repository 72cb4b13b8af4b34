-- Daily, trailing 7-day and trailing 28-day distinct feed users, and stickiness.
WITH ud AS (SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS day, user_id FROM feed_actions
            WHERE timezone('UTC', time) >= TIMESTAMP '{start}' AND timezone('UTC', time) < TIMESTAMP '{end}'),
days AS (SELECT DISTINCT day FROM ud)
SELECT d.day,
       CAST(count(DISTINCT u.user_id) FILTER (WHERE u.day = d.day) AS BIGINT) AS dau,
       CAST(count(DISTINCT u.user_id) FILTER (WHERE u.day > d.day - 7) AS BIGINT) AS wau,
       CAST(count(DISTINCT u.user_id) AS BIGINT) AS mau,
       count(DISTINCT u.user_id) FILTER (WHERE u.day = d.day) / count(DISTINCT u.user_id) AS stickiness
FROM days d JOIN ud u ON u.day <= d.day AND u.day > d.day - 28
GROUP BY d.day
