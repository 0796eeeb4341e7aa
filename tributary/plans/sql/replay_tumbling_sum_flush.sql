-- 2 s tumbling sums of the count field per key under an ascending watermark
-- (largest earlier time - 1 ms); every open window is flushed at the end.
WITH parts AS (
  SELECT msg_id, arrival_ts, string_split(line, ',') AS f
  FROM key_lines
  WHERE line IS NOT NULL AND line <> '' AND NOT contains(line, '-')
), events AS (
  SELECT msg_id, arrival_ts, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS t, TRY_CAST(f[3] AS BIGINT) AS c
  FROM parts WHERE len(f) >= 3 AND regexp_full_match(f[2], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
), marked AS (
  SELECT *, max(t) OVER (ORDER BY arrival_ts, msg_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm,
         t - t % 2000 AS ws
  FROM events WHERE t IS NOT NULL AND c IS NOT NULL
)
SELECT key, epoch_ms(ws) AS window_start, epoch_ms(ws + 2000) AS window_end,
       CAST(sum(c) AS BIGINT) AS total
FROM marked WHERE wm IS NULL OR wm < ws + 2000 - 1
GROUP BY key, ws
