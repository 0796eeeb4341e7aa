-- Sliding 10 s / 5 s windows per key: counted rows and their mean event
-- time truncated to whole milliseconds; the time field is trimmed first.
WITH parts AS (
  SELECT msg_id, arrival_ts, string_split(line, ',') AS f
  FROM key_lines
  WHERE line IS NOT NULL AND line <> '' AND NOT contains(line, '-')
), trimmed AS (
  SELECT msg_id, arrival_ts, f[1] AS key,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tf
  FROM parts WHERE len(f) >= 2
), events AS (
  SELECT msg_id, arrival_ts, key, TRY_CAST(tf AS BIGINT) AS t
  FROM trimmed WHERE regexp_full_match(tf, '[0-9]+')
), marked AS (
  SELECT *, max(t) OVER (ORDER BY arrival_ts, msg_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
  FROM events WHERE t IS NOT NULL
), windows AS (
  SELECT key, t, wm, (t - t % 5000) - i * 5000 AS ws FROM marked, range(2) r(i)
)
SELECT key, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       count(*) AS n, CAST(sum(CAST(t AS HUGEINT)) // count(*) AS DOUBLE) AS avg_ms
FROM windows WHERE wm IS NULL OR wm < ws + 10000 - 1
GROUP BY key, ws
