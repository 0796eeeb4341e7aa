-- 10 s tumbling windows offset by 5 s, 5 s watermark delay, 5 s allowed
-- lateness: a row is dropped once wm >= window_end - 1 ms + 5 s.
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
SELECT key, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, count(*) AS n
FROM marked WHERE wm IS NULL OR wm < ws + 10000 - 1 + 5000
GROUP BY ALL
