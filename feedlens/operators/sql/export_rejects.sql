-- Non-blank, non-header export lines that fail parsing, with the first failed check.
WITH l AS (SELECT export_id, line_no, line, regexp_replace(line, '\r$', '') AS t FROM export_lines),
s AS (SELECT *, string_split(t, chr(9)) AS f FROM l
      WHERE t <> '' AND t <> 'day' || chr(9) || 'month' || chr(9) || 'user_id' || chr(9) || 'country' || chr(9) || 'source' || chr(9) || 'views' || chr(9) || 'likes' || chr(9) || 'CTR' || chr(9) || 'views_per_user' || chr(9) || 'likes_per_user' || chr(9) || 'messages' || chr(9) || 'messages_per_user'),
r AS (SELECT export_id, line_no, line,
             CASE WHEN len(f) <> 12 THEN 'field_count'
                  WHEN NOT ((regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(f[1], '%Y-%m-%d') IS NOT NULL) AND (regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(f[2], '%Y-%m-%d') IS NOT NULL)) THEN 'bad_date'
                  WHEN NOT ((regexp_full_match(f[3], '[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL) AND (regexp_full_match(f[6], '[0-9]+') AND try_cast(f[6] AS BIGINT) IS NOT NULL) AND (regexp_full_match(f[7], '[0-9]+') AND try_cast(f[7] AS BIGINT) IS NOT NULL) AND (regexp_full_match(f[11], '[0-9]+') AND try_cast(f[11] AS BIGINT) IS NOT NULL)) THEN 'bad_integer'
                  WHEN NOT ((regexp_full_match(f[8], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR f[8] IN ('nan', 'inf', '-inf')) AND (regexp_full_match(f[9], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR f[9] IN ('nan', 'inf', '-inf')) AND (regexp_full_match(f[10], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR f[10] IN ('nan', 'inf', '-inf')) AND (regexp_full_match(f[12], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR f[12] IN ('nan', 'inf', '-inf'))) THEN 'bad_number' END AS reason
      FROM s)
SELECT export_id, line_no, line, reason FROM r WHERE reason IS NOT NULL
