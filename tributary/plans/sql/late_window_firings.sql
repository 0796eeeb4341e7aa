-- Firing log: one firing per window with on-time rows (their count), then
-- one firing per late row in arrival order with the running total.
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
), classed AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < ws + 10000 - 1 THEN 'on_time'
                 WHEN wm < ws + 10000 - 1 + 5000 THEN 'late'
                 ELSE 'dropped' END AS class
  FROM marked
), per_window AS (
  SELECT key, ws, sum(CASE WHEN class = 'on_time' THEN 1 ELSE 0 END) AS on_time
  FROM classed WHERE class <> 'dropped' GROUP BY ALL
), late AS (
  SELECT c.key, c.ws, p.on_time,
         row_number() OVER (PARTITION BY c.key, c.ws ORDER BY c.arrival_ts, c.msg_id) AS late_no
  FROM classed c JOIN per_window p ON c.key = p.key AND c.ws = p.ws
  WHERE c.class = 'late'
)
SELECT key, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       1 AS firing_no, CAST(on_time AS BIGINT) AS n, false AS is_late
FROM per_window WHERE on_time > 0
UNION ALL
SELECT key, epoch_ms(ws), epoch_ms(ws + 10000),
       CAST(late_no + CASE WHEN on_time > 0 THEN 1 ELSE 0 END AS INTEGER),
       CAST(on_time + late_no AS BIGINT), true
FROM late
