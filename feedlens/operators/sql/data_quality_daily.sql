-- Data-quality counts per table and UTC event date.
WITH f AS (SELECT CAST(timezone('UTC', time) AS DATE) AS d, * FROM feed_actions),
m AS (SELECT CAST(timezone('UTC', time) AS DATE) AS d, * FROM message_actions),
fd AS (SELECT d, count(*) AS n FROM (SELECT DISTINCT * FROM f) GROUP BY 1),
md AS (SELECT d, count(*) AS n FROM (SELECT DISTINCT * FROM m) GROUP BY 1),
fa AS (SELECT d, count(*) AS rows,
              count(*) FILTER (WHERE gender IS NULL OR age IS NULL OR os IS NULL OR country IS NULL OR source IS NULL) AS nulls,
              count(*) FILTER (WHERE action IS NULL OR action NOT IN ('view', 'like')) AS bad
       FROM f GROUP BY 1),
ma AS (SELECT d, count(*) AS rows,
              count(*) FILTER (WHERE gender IS NULL OR age IS NULL OR os IS NULL OR country IS NULL OR source IS NULL) AS nulls,
              count(*) FILTER (WHERE user_id = receiver_id) AS selfm
       FROM m GROUP BY 1)
SELECT 'feed_actions' AS table_name, fa.d AS event_date, CAST(rows AS BIGINT) AS rows, CAST(rows - fd.n AS BIGINT) AS repeated_rows,
       CAST(nulls AS BIGINT) AS null_attribute_rows, CAST(bad AS BIGINT) AS bad_action_rows, CAST(0 AS BIGINT) AS self_messages
FROM fa JOIN fd USING (d)
UNION ALL
SELECT 'message_actions', ma.d, CAST(rows AS BIGINT), CAST(rows - md.n AS BIGINT), CAST(nulls AS BIGINT), CAST(0 AS BIGINT),
       CAST(selfm AS BIGINT)
FROM ma JOIN md USING (d)
