-- Per listed user and table, the rows that name them.
WITH users AS (SELECT DISTINCT unnest([{user_ids}]::BIGINT[]) AS user_id),
named AS (
  SELECT 'feed_actions' AS table_name, CAST(user_id AS VARCHAR) AS id FROM feed_actions
  UNION ALL SELECT 'message_actions', CAST(user_id AS VARCHAR) FROM message_actions
  UNION ALL SELECT 'message_actions', CAST(receiver_id AS VARCHAR) FROM message_actions WHERE receiver_id IS DISTINCT FROM user_id
  UNION ALL SELECT 'export_lines', regexp_extract(split_part(line, chr(9), 3), '^\s*-?([0-9]+)\s*$', 1) FROM export_lines)
SELECT u.user_id, t.table_name, count(n.id) AS rows_erased
FROM users u CROSS JOIN (VALUES ('feed_actions'), ('message_actions'), ('export_lines')) t(table_name)
LEFT JOIN named n ON n.id = CAST(u.user_id AS VARCHAR) AND n.table_name = t.table_name GROUP BY ALL
