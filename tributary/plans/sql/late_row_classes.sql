-- Each valid event's class for its offset tumbling window under a 5 s
-- watermark delay and 5 s lateness.
WITH parts AS (
  SELECT msg_id, arrival_ts, string_split(line, ',') AS f
  FROM key_lines
  WHERE line IS NOT NULL AND line <> '' AND NOT contains(line, '-')
), events AS (
  SELECT msg_id, arrival_ts, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS t
  FROM parts WHERE len(f) >= 2 AND regexp_full_match(f[2], '[0-9]+')
), marked AS (
  SELECT *, max(t) OVER (ORDER BY arrival_ts, msg_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm,
         t - ((t - 5000) % 10000 + 10000) % 10000 AS ws
  FROM events WHERE t IS NOT NULL
)
SELECT msg_id, key, epoch_ms(ws) AS window_start,
       CASE WHEN wm IS NULL OR wm < ws + 10000 - 1 THEN 'on_time'
            WHEN wm < ws + 10000 - 1 + 5000 THEN 'late'
            ELSE 'dropped' END AS class
FROM marked
