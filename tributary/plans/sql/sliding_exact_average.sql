-- Sliding 10 s / 5 s windows per key: counted rows and the exact mean of
-- the count field.
WITH parts AS (
  SELECT msg_id, arrival_ts, string_split(line, ',') AS f
  FROM key_lines
  WHERE line IS NOT NULL AND line <> '' AND NOT contains(line, '-')
), events AS (
  SELECT msg_id, arrival_ts, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS t, TRY_CAST(f[3] AS BIGINT) AS c
  FROM parts WHERE len(f) >= 3 AND regexp_full_match(f[2], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
), marked AS (
  SELECT *, max(t) OVER (ORDER BY arrival_ts, msg_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
  FROM events WHERE t IS NOT NULL AND c IS NOT NULL
), windows AS (
  SELECT key, c, wm, (t - t % 5000) - i * 5000 AS ws FROM marked, range(2) r(i)
)
SELECT key, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       count(*) AS n, avg(c) AS avg_count
FROM windows WHERE wm IS NULL OR wm < ws + 10000 - 1
GROUP BY key, ws
