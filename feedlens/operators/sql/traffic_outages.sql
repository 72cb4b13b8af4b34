-- Runs of 15-minute buckets without a row of a product, with its rows a week before.
WITH logs AS (SELECT 'Feednews' AS product, timezone('UTC', time) AS ts FROM feed_actions
              UNION ALL SELECT 'Messages', timezone('UTC', time) FROM message_actions),
buckets AS (SELECT p.product, b.bucket FROM (VALUES ('Feednews'), ('Messages')) p(product),
            (SELECT unnest(generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}' - INTERVAL 15 MINUTE, INTERVAL 15 MINUTE)) AS bucket) b),
used AS (SELECT DISTINCT product, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket FROM logs WHERE ts >= TIMESTAMP '{start}' AND ts < TIMESTAMP '{end}'),
free AS (SELECT product, bucket, bucket - INTERVAL 15 MINUTE * row_number() OVER (PARTITION BY product ORDER BY bucket) AS run
         FROM buckets ANTI JOIN used USING (product, bucket)),
gaps AS (SELECT product, min(bucket) AS gap_start, max(bucket) + INTERVAL 15 MINUTE AS gap_end, count(*) AS empty_buckets FROM free GROUP BY product, run)
SELECT g.product, gap_start, gap_end, empty_buckets,
       (SELECT count(*) FROM logs l WHERE l.product = g.product AND l.ts >= gap_start - INTERVAL 7 DAY AND l.ts < gap_end - INTERVAL 7 DAY) AS rows_week_before
FROM gaps g
