-- Per day and dimension: slices, totals, repeated rows, and agreement of the deduplicated totals.
WITH per AS (SELECT event_date, dimension, count(*) AS slices, sum(views) AS views, sum(likes) AS likes,
                    sum(messages_received) AS messages_received, sum(messages_sent) AS messages_sent
             FROM slice_history GROUP BY 1, 2),
dd AS (SELECT event_date, dimension, count(*) AS n, sum(views) AS v, sum(likes) AS l, sum(messages_received) AS mr,
              sum(messages_sent) AS ms FROM (SELECT DISTINCT * FROM slice_history) GROUP BY 1, 2),
ag AS (SELECT event_date, count(DISTINCT (v, l, mr, ms)) = 1 AS agrees FROM dd GROUP BY 1)
SELECT per.event_date, per.dimension, CAST(slices AS BIGINT) AS slices, CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,
       CAST(messages_received AS BIGINT) AS messages_received, CAST(messages_sent AS BIGINT) AS messages_sent,
       CAST(slices - dd.n AS BIGINT) AS repeated_rows, agrees
FROM per JOIN dd USING (event_date, dimension) JOIN ag USING (event_date)
