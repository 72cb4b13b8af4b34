-- User-days whose feed rows carry more than one attribute combination.
WITH c AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day, user_id, gender, age, os, country, source, count(*) AS n
           FROM feed_actions GROUP BY ALL)
SELECT day, user_id, CAST(count(*) AS BIGINT) AS combinations, CAST(sum(n) AS BIGINT) AS feed_rows
FROM c GROUP BY 1, 2 HAVING count(*) > 1
